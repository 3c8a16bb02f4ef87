"""Repartitioning that scales the task count with the input to keep task sizes roughly constant.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions.
A hash table or sort over ledger rows needs ten or more times that size in memory.
"""

import re
from collections.abc import Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Config key and default for the number of source file bytes processed per task.
BYTES_PER_TASK_SETTING = "spark.duebook.bytesPerTask"
_DEFAULT_BYTES_PER_TASK = 8 * 2**20

# Spark's config key and default for the most partitions a task writes directly to disk.
_BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
_DEFAULT_BYPASS_MERGE_THRESHOLD = 200

# An input split with at most this many tasks' worth of data is small enough to buffer.
_TASKS_PER_SMALL_SPLIT = 4

_GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")


def repartition_if_large(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by non-skewed keys into `estimate_task_count` partitions, if above one."""
    n_tasks = estimate_task_count(df)
    return df.repartition(n_tasks, *keys) if n_tasks > 1 else df


def repartition_skewed(
    df: DataFrame, n_tasks: int, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Repartition into `n_tasks` by possibly skewed `keys` and `_origin`, the input partition id.

    A task that writes to many partitions first buffers all its rows in memory, and a compressed
    input split can hold many millions. In that case an extra shuffle is added, with few enough
    partitions to be written directly to disk. Spark then reads them at its advisory partition size.

    Args:
        spread_by: Narrow columns that distinguish the rows of a hot key.
    """
    spark = df.sparkSession
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    bypass_threshold = int(
        spark.conf.get(
            _BYPASS_MERGE_THRESHOLD_SETTING, str(_DEFAULT_BYPASS_MERGE_THRESHOLD)
        )
    )
    small_split_bytes = _TASKS_PER_SMALL_SPLIT * _get_bytes_per_task(spark)
    if (
        n_tasks > bypass_threshold > 0
        and spark._jconf.filesMaxPartitionBytes() > small_split_bytes
    ):
        with_origin = with_origin.hint("rebalance", bypass_threshold, *keys, *spread_by)
    return with_origin.repartition(n_tasks, *keys, "_origin")


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the tasks needed for the sources of `df`: either 1, or at least one per core."""
    spark = df.sparkSession
    n_tasks = ceil(estimate_source_bytes(df) / _get_bytes_per_task(spark))
    return max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else 1


def estimate_source_bytes(df: DataFrame) -> int:
    """Return a best-effort estimate of the total size of the source tables of `df`.

    Spark's estimate for `df` itself is unsuitable, since it multiplies sizes at each join. A
    partitioned catalog table has no size statistics until analysed, so file sizes are used instead.
    """
    default_size = df.sparkSession._jconf.defaultSizeInBytes()
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    known_bytes = sum(size for size in sizes if size < default_size)
    return (
        known_bytes
        if max(sizes) < default_size
        else max(known_bytes, _get_input_file_bytes(df))
    )


def _get_bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(BYTES_PER_TASK_SETTING, str(_DEFAULT_BYTES_PER_TASK)))


def _get_input_file_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`, or 0 if they cannot be listed."""
    paths = [
        _GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
    ]
    if not paths:
        return 0
    try:
        files = df.sparkSession.read.load(paths, "binaryFile", recursiveFileLookup=True)
    except AnalysisException as error:
        # A Hive table reports only its root folder, which may not exist if its data is elsewhere.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return estimate_source_bytes(files)
