"""Streaming state persisted across micro-batches."""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.operators.tasks import estimate_task_count
from duebook.sources.files import glob_paths, touch
from duebook.sources.schemas import NUMBER, columns
from duebook.sources.versioned import VersionedTable

# Spark config key and default for the partition count of a new stream's tables.
PARTITIONS_SETTING = "spark.duebook.streamPartitions"
_DEFAULT_PARTITIONS = 8

# Number of versions merged into one at each compaction tier.
MERGE_FACTOR = 8


class History:
    """An append-only state table, written per batch and read by partition.

    Version 0 holds any initial rows. Later versions merge earlier ones using tiered compaction,
    so read and write amplification both grow only logarithmically. Versions are immutable, so a
    replayed batch reads the same state as its first attempt.

    Args:
        partition: Partition ID expression, from `partition_by_day` or `partition_by_hash`.
        condense: Function that reduces rows during compaction while preserving their semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition: Column,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.schema = schema.toNullable()
        self.partition = partition
        self.condense = condense
        self.table = VersionedTable(
            spark, folder, columns(schema, part=NUMBER), ["part"]
        )

    def last_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(self.table.folders(), default=0)

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Collect the partition IDs in `df`. Their count is bounded by the date range or config."""
        return [part for (part,) in df.select(self.partition).distinct().collect()]

    def add(self, version: int, df: DataFrame) -> None:
        """Commit `df` as `version`, unless that version is already committed."""
        if version in self.table.folders():
            return
        df = df.to(self.schema)
        if versions_to_compact := set(_get_active_versions(version - 1)) - set(
            _get_active_versions(version)
        ):
            previous_df = self.table.read_versions(versions_to_compact).drop("part")
            df = self.condense(previous_df.unionByName(df))
        self.table.commit(
            _repartition_for_write(df.withColumn("part", self.partition)), version
        )

    def up_to(self, version: int, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read rows added up to and including `version`, optionally filtered to `partitions`."""
        df = self.table.read_versions(_get_active_versions(version))
        if partitions is not None:
            df = df.where(F.col("part").isin(list(partitions)))
        return df.drop("part")


def partition_by_day(time_column: str) -> Column:
    """Return a daily partition ID, expressed as days since the Unix epoch."""
    return F.unix_date(F.col(time_column).cast("date"))


def partition_by_hash(spark: SparkSession, folder: str, key: str) -> Column:
    """Return a hash partition ID. The partition count is persisted in `folder` on first start."""
    marker = f"{folder}/_PARTITIONS="
    if not glob_paths(spark, f"{marker}*"):
        touch(
            spark,
            f"{marker}{int(spark.conf.get(PARTITIONS_SETTING, str(_DEFAULT_PARTITIONS)))}",
        )
    n_partitions = int(glob_paths(spark, f"{marker}*")[0].rpartition("=")[2])
    return F.pmod(F.xxhash64(key), F.lit(n_partitions)).cast("int")


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Cluster rows by `part`, splitting large partitions because each write task sorts its rows."""
    n_tasks = estimate_task_count(df)
    if n_tasks == 1:
        return df.hint("rebalance", "part")
    return df.repartitionByRange(n_tasks, "part", F.xxhash64(*df.columns))


def _get_active_versions(version: int) -> Iterator[int]:
    """Yield the versions that together contain every row up to `version` exactly once."""
    span = 1
    while version > 0:
        while version % (span * MERGE_FACTOR) == 0:
            span *= MERGE_FACTOR
        yield version
        version -= span
    yield 0
