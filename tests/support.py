"""Helpers for comparing results and inspecting plans."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from duebook import crosscheck
from duebook.operators.skew import HOT_KEY_ROWS_SETTING
from duebook.operators.tasks import BYTES_PER_TASK_SETTING
from duebook.sources.schemas import TABLES

# Force large-table code paths on small tables: no broadcast joins, with hot keys and many ranges.
LARGE_SCALE_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    HOT_KEY_ROWS_SETTING: "40",
}

# Lower the AQE thresholds so that Spark splits skewed partitions even in small tables.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Make Spark read small shuffles as many partitions, as it would for large tables.
SMALL_SHUFFLE_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

INJECTED_FAILURE_MESSAGE = "stopped for the test"

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_reference_query(query_name, data_dir):
    """Run the named query in DuckDB and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        relation = connection.sql(crosscheck.render_statement(query_name))
        duckdb_types = [str(dtype).lower() for dtype in relation.types]
        spark_types = [_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types]
        return list(zip(relation.columns, spark_types)), relation.fetchall()


def assert_matches_reference_query(result_df, query_name, data_dir):
    """Assert that the schema and rows match the named reference query; return the row count."""
    expected_dtypes, expected_rows = run_reference_query(query_name, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual, expected):
    """Assert that two lists hold the same rows in any order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def create_dataframe(spark, schema, rows):
    """Create a DataFrame from dict rows. `schema` is a Spark schema or a source table name."""
    schema = TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def fail_on_read(df):
    """Return `df` with a filter that fails any job that reads its rows."""
    return df.where(F.raise_error(F.lit(INJECTED_FAILURE_MESSAGE)).isNull())


@contextmanager
def inject_failure(owner, method, on_call, after=False):
    """Inject a failure before or after the given call to a method and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_or_fail(*args, **kwargs):
        should_fail = next(call_counter) == on_call
        result = original(*args, **kwargs) if after or not should_fail else None
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return result

    with patch.object(owner, method, call_or_fail), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_scans(df):
    """Execute `df` and return the file scans that remain in its final plan after reuse."""
    df.collect()
    initial_plan_indent, scans = None, []
    for line in get_physical_plan(df).splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if initial_plan_indent is not None and indent > initial_plan_indent:
            continue
        initial_plan_indent = indent if "== Initial Plan ==" in line else None
        scans += [line] * ("FileScan" in line)
    return scans


def get_max_task_share(df):
    arrow_table = df.withColumn("task", F.spark_partition_id()).toArrow()
    return max(
        entry["counts"].as_py() for entry in arrow_table["task"].value_counts()
    ) / len(arrow_table)


def count_shuffled_rows(df):
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def get_max_buffered_rows_per_task(df):
    """Execute `df` and return the highest average rows per map task of any buffered shuffle.

    Spark buffers a task's shuffle output when it writes to more than 200 partitions.
    """

    def get_max_buffered_rows(node):
        if node.nodeName().endswith("QueryStage"):
            return get_max_buffered_rows(node.plan())
        rows_per_task, children = 0, node.children()
        if node.nodeName() == "Exchange" and node.numPartitions() > 200:
            rows_per_task = (
                node.metrics().apply("shuffleRecordsWritten").value()
                / node.numMappers()
            )
        return max(
            [
                rows_per_task,
                *(
                    get_max_buffered_rows(children.apply(i))
                    for i in range(children.size())
                ),
            ]
        )

    df.collect()
    return get_max_buffered_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def get_max_tasks_per_stage(spark, action):
    """Run `action` and return the maximum number of tasks in any of its stages."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def override_conf_for_task_count(spark, data_dir, n_tasks, table="repay_schedule"):
    """Temporarily set the bytes per task so that a small table is split across `n_tasks` tasks."""
    size_bytes = Path(data_dir, f"{table}.parquet").stat().st_size
    return override_spark_conf(
        spark, {BYTES_PER_TASK_SETTING: str(size_bytes // n_tasks)}
    )


@contextmanager
def override_spark_conf(spark, settings):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _row_sort_key(row):
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, 0 if value is None else value) for value in floats_last
    ] + [value is None for value in row]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
