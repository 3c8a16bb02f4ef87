"""File-based versioned tables with atomic commits.

Each write goes to a new directory, `version=<number>-<attempt>`, and becomes visible only once its
commit marker exists. Nothing is overwritten or deleted, so a job can read one version while
writing the next, and a partial write leaves readers on the previous version. Concurrent writers
to the same table are not supported.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.sources.files import glob_paths, touch

_COMMIT_MARKER = "_COMMITTED"

# Spark config key for the number of change batches stored between full table snapshots.
COMPACTION_SETTING = "spark.duebook.batchesPerCompaction"
_BATCHES_PER_COMPACTION = 24


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as a directory of numbered versions."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    file_format: FileFormat = PARQUET

    def folders(self) -> dict[int, str]:
        """Map each committed version to its directory, oldest first."""
        return {
            _parse_version(folder): folder
            for folder in _list_committed_paths(self.spark, self.path)
        }

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.folders())

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self._read(list(self.folders().values())[-1:])

    def read_all(self) -> DataFrame:
        """Read the union of all committed versions, for append-only tables."""
        return self._read(list(self.folders().values()))

    def read_versions(self, versions: Iterable[int]) -> DataFrame:
        """Read the union of the given versions, skipping any that are not committed."""
        folders = self.folders()
        return self._read(
            [folders[version] for version in versions if version in folders]
        )

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit `df` as `version` (by default the next one) and read that version back.

        An already committed version is left unchanged, which makes replays idempotent.
        """
        folders = self.folders()
        if version is None:
            version = max(folders, default=-1) + 1
        if version not in folders:
            folders[version] = f"{self.path}/version={_new_attempt_id(version)}"
            writer = df.select(self.schema.names).write.partitionBy(*self.partition_by)
            writer.save(
                folders[version],
                self.file_format.name,
                **self.file_format.write_options,
            )
            touch(self.spark, f"{folders[version]}/{_COMMIT_MARKER}")
        return self._read([folders[version]])

    def _read(self, folders: list[str]) -> DataFrame:
        return _read(self.spark, self.path, folders, self.schema, self.file_format)


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table partitioned by `day_column`, with each partition versioned separately."""

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str

    def folders(self) -> dict[date, str]:
        """Map each partition date to the directory of its latest committed version."""
        committed_paths = _list_committed_paths(
            self.spark, f"{self.path}/{self.day_column}=*"
        )
        return {_parse_partition_date(folder): folder for folder in committed_paths}

    def read(self) -> DataFrame:
        """Read the latest committed version of every partition."""
        return _read(
            self.spark, self.path, list(self.folders().values()), self.schema, PARQUET
        )

    def commit(self, df: DataFrame, days: Sequence[date]) -> None:
        """Replace the partitions for `days` with `df` in one job. A partition may be empty."""
        attempt_id = _new_attempt_id(
            max(map(_parse_version, self.folders().values()), default=-1) + 1
        )
        versioned_df = df.select(*self.schema.names, F.lit(attempt_id).alias("version"))
        versioned_df.write.parquet(
            self.path, "append", partitionBy=[self.day_column, "version"]
        )
        for day in days:
            touch(
                self.spark,
                f"{self.path}/{self.day_column}={day}/version={attempt_id}/{_COMMIT_MARKER}",
            )


def is_compaction_due(spark: SparkSession, batch_number: int) -> bool:
    """Return whether to write a full table snapshot after this batch. Batch numbers start at 1."""
    return (
        batch_number
        % int(spark.conf.get(COMPACTION_SETTING, str(_BATCHES_PER_COMPACTION)))
        == 0
    )


def _new_attempt_id(version: int) -> str:
    return f"{version:010d}-{uuid4().hex}"


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("version=")[2].partition("-")[0])


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.split("/")[-2].partition("=")[2])


def _list_committed_paths(spark: SparkSession, parent: str) -> list[str]:
    markers = glob_paths(spark, f"{parent}/version=*/{_COMMIT_MARKER}")
    return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]


def _read(
    spark: SparkSession,
    root: str,
    folders: list[str],
    schema: StructType,
    file_format: FileFormat,
) -> DataFrame:
    if not folders:
        null_columns = [
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return spark.range(1).select(null_columns).where(F.lit(False))
    reader = spark.read.schema(schema).options(
        basePath=root, **file_format.read_options
    )
    return reader.load(folders, file_format.name).select(schema.names)
