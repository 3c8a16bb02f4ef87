"""Gaps-and-islands grouping of time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_island_ids(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    end: Column,
    output_col: str,
) -> DataFrame:
    """Number each group's islands of contiguous intervals from 1 in time order, in `output_col`.

    An interval extends an island if it starts no later than the `end` of some earlier interval.
    Each group is sorted in a single task, so aggregate its intervals per day or time slot first.
    """
    window = Window.partitionBy(*by).orderBy(start_col)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_island_flag = F.when(F.col(start_col) <= previous_max_end, 0).otherwise(1)
    # The default frame includes all rows with an equal start, so their order does not matter.
    return intervals.withColumn(output_col, new_island_flag).withColumn(
        output_col, F.sum(output_col).over(window)
    )
