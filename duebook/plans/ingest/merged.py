"""Merge-on-read upserts that avoid rewriting the whole table for each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.keys import merge_newest, newest_per_key
from duebook.sources.versioned import VersionedTable, is_compaction_due


def merge_into_folder(
    table_path: str,
    initial_df: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Upsert `updates` into the table at `table_path` using `merge_newest`, and return the result.

    The first merge starts from `initial_df` and writes a full snapshot. Later merges write a delta
    with the latest update per key, skipping those already stored. Deltas are merged with the
    snapshot on read and periodically compacted into a new snapshot.
    """
    spark = initial_df.sparkSession
    snapshots = VersionedTable(spark, f"{table_path}/copies", initial_df.schema)
    deltas = VersionedTable(spark, f"{table_path}/winners", initial_df.schema)
    if not snapshots.exists():
        return snapshots.commit(
            merge_newest(initial_df, updates, keys, version_columns)
        )

    snapshot_df = snapshots.read()
    snapshot_version = max(snapshots.folders())
    next_version = max(deltas.folders(), default=0) + 1
    pending_df = deltas.read_versions(range(snapshot_version + 1, next_version))
    existing_df = snapshot_df.where(F.isnotnull(version_columns[0])).unionByName(
        pending_df
    )
    delta_df = newest_per_key(updates, keys, version_columns).join(
        existing_df, [*keys, *version_columns], "left_anti"
    )
    merged_df = merge_newest(
        snapshot_df,
        pending_df.unionByName(deltas.commit(delta_df, next_version)),
        keys,
        version_columns,
    )
    return (
        snapshots.commit(merged_df, next_version)
        if is_compaction_due(spark, next_version)
        else merged_df
    )
