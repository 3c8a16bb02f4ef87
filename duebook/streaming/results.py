"""Merge-on-read storage for streaming job results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from duebook.operators.skew import lookup_join
from duebook.sources.schemas import COUNT, columns
from duebook.sources.versioned import VersionedTable, is_compaction_due


class ResultTable:
    """A merge-on-read table in which each batch replaces all rows for its affected keys.

    A batch writes only those rows, as a revision versioned by batch number, so replays are
    idempotent. Reads merge the revisions with the latest snapshot, and periodic compaction writes
    a new snapshot.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, schema: StructType, key: str
    ):
        self.spark = spark
        self.key = key
        self.copies = VersionedTable(spark, f"{base_dir}/copies", schema)
        revision_schema = columns(schema, revision=COUNT, is_row=BooleanType())
        self.revisions = VersionedTable(spark, f"{base_dir}/revisions", revision_schema)

    def start_from(self, version: int, snapshot: DataFrame) -> None:
        """Commit `snapshot` as the state after batch `version`, unless that batch has a revision."""
        if version not in self.revisions.folders():
            self.copies.commit(snapshot, version)

    def replace(
        self, version: int, updates: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Replace all rows for each key in `updates`, and delete any `keys` absent from it."""
        revision = updates.withColumn("is_row", F.lit(True))
        if keys is not None:
            tombstones = keys.withColumn("is_row", F.lit(False))
            revision = revision.unionByName(tombstones, allowMissingColumns=True)
        self.revisions.commit(
            revision.withColumn("revision", F.lit(version).cast(COUNT)), version
        )
        if is_compaction_due(self.spark, version):
            self.copies.commit(self.read(), version)

    def read(self) -> DataFrame:
        """Return the table as of the last fully committed batch."""
        base_version = max(self.copies.folders(), default=0)
        revisions = self.revisions.read_versions(
            v for v in self.revisions.folders() if v > base_version
        )
        latest_revisions = revisions.groupBy(self.key).agg(
            F.max("revision").alias("latest")
        )
        # Snapshot rows have a null revision, so they are kept only if their key has no revisions.
        snapshot = self.copies.read_versions([base_version])
        candidates = revisions.where("is_row").unionByName(
            snapshot, allowMissingColumns=True
        )
        return (
            lookup_join(candidates, latest_revisions, [self.key], "left")
            .where(F.equal_null("revision", "latest"))
            .select(self.copies.schema.names)
        )
