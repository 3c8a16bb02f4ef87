"""Running sums, minima and maxima over ordered groups of any size.

A window sorts each group in a single task. That suits normal groups (`with_running_aggregates`),
but not a hot key or a whole table, which `with_range_partitioned_aggregates` splits into range
partitions that are processed in parallel.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.skew import get_shuffle_partitions, split_by_hot_keys
from duebook.operators.tasks import repartition_if_large, estimate_task_count
from duebook.sources.scratch import materialize

# `with_running_aggregates` or `with_range_partitioned_aggregates`: same arguments, same results.
Accumulator = Callable[..., DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that combines two of its partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    includes_current: bool = True


def running_sum(value: Column | str) -> RunningAggregate:
    """Define the sum up to and including the current row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define the minimum non-null value up to and including the current row."""
    return RunningAggregate(value, F.min, F.least)


def previous_max(value: Column | str) -> RunningAggregate:
    """Define the maximum non-null value before the current row."""
    return RunningAggregate(value, F.max, F.greatest, includes_current=False)


def with_running_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within groups that each fit one task. `order` must have no ties."""
    window = Window.partitionBy(*by).orderBy(*order)

    def aggregate_over_window(spec: RunningAggregate) -> Column:
        end = Window.currentRow if spec.includes_current else -1
        frame = window.rowsBetween(Window.unboundedPreceding, end)
        return spec.aggregate(spec.value).over(frame)

    return rows.withColumns(
        {name: aggregate_over_window(spec) for name, spec in columns.items()}
    )


def with_range_partitioned_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within groups of any size, or over the whole table if `by` is empty.

    Each range partition is aggregated independently, then combined with its group's aggregates
    from preceding ranges. Spark picks range boundaries by sampling, so the ranges are
    materialized before being read twice.
    """
    n_ranges = estimate_task_count(rows)
    if n_ranges > get_shuffle_partitions(rows):
        partitioned = rows.repartitionByRange(n_ranges, *by, *order)
    else:
        n_ranges = get_shuffle_partitions(rows)
        partitioned = rows.repartitionByRange(*by, *order)
    with_range_ids = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    # Hash partitioning on the range id would give some tasks several ranges and others none.
    repartitioned = with_range_ids.repartitionById(n_ranges, "_range")
    local_aggregates = with_running_aggregates(
        repartitioned, ["_range", *by], order, **columns
    )

    # Only a range's first group can start in an earlier one, so this is at most one row per range.
    preceding_aggregates = F.broadcast(
        _aggregate_preceding_ranges(with_range_ids, by, columns)
    )
    join_condition = [
        F.col(key).eqNullSafe(F.col(f"_carried.{key}")) for key in ("_range", *by)
    ]
    combined = {
        name: spec.combine(F.col(f"_carried.{name}"), F.col(name)).cast(
            local_aggregates.schema[name].dataType
        )
        for name, spec in columns.items()
    }
    joined = local_aggregates.join(preceding_aggregates, join_condition, "left")
    return joined.withColumns(combined).drop("_range", "_carried")


def dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Accumulator], DataFrame],
) -> DataFrame:
    """Apply a per-group `transform` with the accumulator that suits each group's size.

    Only hot keys incur the extra shuffle of `with_range_partitioned_aggregates`; the rest use a
    plain window. In a large table the rest are repartitioned by key up front, so `transform`
    needs no further shuffle.
    """
    normal_rows, hot_rows = split_by_hot_keys(rows, keys)
    result = transform(
        repartition_if_large(normal_rows, *keys), with_running_aggregates
    )
    return (
        result
        if hot_rows is None
        else result.unionByName(transform(hot_rows, with_range_partitioned_aggregates))
    )


def _aggregate_preceding_ranges(
    df: DataFrame, by: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """For each group that continues into a range, aggregate over its preceding ranges."""
    range_aggregates = df.groupBy("_range", *by).agg(
        *[spec.aggregate(spec.value).alias(name) for name, spec in columns.items()]
    )
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        range_aggregates.select(
            "_range",
            *by,
            F.count("*").over(preceding).alias("_earlier_ranges"),
            *[
                spec.aggregate(name).over(preceding).alias(name)
                for name, spec in columns.items()
            ],
        )
        .where(F.col("_earlier_ranges") > 0)
        .select(F.struct("_range", *by, *columns).alias("_carried"))
    )
