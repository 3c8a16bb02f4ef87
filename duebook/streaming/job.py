"""Base class and shared helpers for streaming jobs that consume the change feed."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from duebook.operators.sieve import bloom_semi_join
from duebook.sources.schemas import LEDGER_CHANGES
from duebook.sources.scratch import materialize, scratch_scope
from duebook.streaming.feed import replay_changes
from duebook.streaming.history import History
from duebook.streaming.results import ResultTable


@dataclass(frozen=True)
class Batch:
    """A micro-batch: its 1-based `number`, new deduplicated `changes` and their log `partitions`."""

    number: int
    changes: DataFrame
    partitions: list[int]


class ChangeJob(ABC):
    """A job that incrementally updates `results` and resumes if restarted on the same directory.

    `log` stores each change exactly once. Duplicates are identical in every column, so they share
    a `log_partition` and deduplication only needs to scan that partition.
    """

    def __init__(self, base_dir: str, results: ResultTable, log_partition: Column):
        self.spark = results.spark
        self.folder = base_dir
        self.results = results
        self.log = History(self.spark, f"{base_dir}/log", LEDGER_CHANGES, log_partition)

    def prepare(self) -> None:
        """Persist any state required before the next batch. No-op by default."""

    @abstractmethod
    def revise(self, batch: Batch) -> None:
        """Update the results for a batch that has already been appended to the log."""

    def start(self, changes: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with the given trigger, such as `processingTime="1 hour"`."""
        self.prepare()
        writer = changes.writeStream.foreachBatch(self._process).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, changes: DataFrame) -> DataFrame:
        """Process all available changes in micro-batches and return the results."""
        query = self.start(changes, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.results.read()

    def replay(self, change_log: DataFrame, n_batches: int) -> DataFrame:
        """Replay the new rows of a stored change log in about `n_batches` micro-batches."""
        return self.catch_up(
            replay_changes(change_log, f"{self.folder}/replay", n_batches)
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        partitions = self.log.partitions_of(batch_df)
        processed_ids = self.log.up_to(batch_number - 1, partitions).select("changeid")
        with scratch_scope(self.spark):
            new_changes = batch_df.distinct().join(
                processed_ids, "changeid", "left_anti"
            )
            batch = Batch(
                batch_number, materialize(new_changes, "new-changes"), partitions
            )
            self.log.add(batch_number, batch.changes)
            self.revise(batch)


def filter_to_changed_charges(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows of `df` whose `chargeid` appears in `changes`."""
    return bloom_semi_join(df, changes, ["chargeid"])
