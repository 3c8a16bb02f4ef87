"""Streaming readers for the change feed and predicates for classifying change events."""

from dataclasses import replace
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.plans.ingest.ledger_changes import UPDATE
from duebook.rules import Rules
from duebook.sources.schemas import LEDGER_CHANGES
from duebook.sources.versioned import FileFormat, VersionedTable


def read_changes(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet change files in `landing_dir` as a stream."""
    reader = spark.readStream.schema(LEDGER_CHANGES).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_dir)


def replay_changes(
    change_log: DataFrame, landing_dir: str, n_batches: int
) -> DataFrame:
    """Replay a stored change log as a stream, including changes appended since the last call.

    Changes not yet in `landing_dir` are written there as new files, sized for about `n_batches`
    micro-batches. Existing files are never modified, so a resumed job sees the same files.
    """
    landing_table = VersionedTable(change_log.sparkSession, landing_dir, LEDGER_CHANGES)
    new_changes_df = change_log.join(
        landing_table.read_all().select("changeid"), "changeid", "left_anti"
    )
    n_new = new_changes_df.count()
    if n_new or not landing_table.exists():
        chunked_format = FileFormat(
            "parquet", {"maxRecordsPerFile": str(ceil(n_new / n_batches))}
        )
        replace(landing_table, file_format=chunked_format).commit(new_changes_df)
    files_per_batch = max(1, ceil(len(landing_table.read().inputFiles()) / n_batches))
    # Uncommitted files from an interrupted write are also read, but only cause duplicate delivery.
    return read_changes(
        change_log.sparkSession, f"{landing_dir}/version=*", files_per_batch
    )


def is_payment() -> Column:
    """Return whether the change is an update that marks its charge as paid."""
    return (F.col("changetype") == UPDATE) & F.isnotnull("realpaiddate")


def is_failed_debit(rules: Rules) -> Column:
    """Return whether the change is an update that reports a failed or held debit."""
    has_failure_flag = F.col("resultflg").isin(list(rules.failed_debit_flags))
    return (F.col("changetype") == UPDATE) & F.isnull("realpaiddate") & has_failure_flag
