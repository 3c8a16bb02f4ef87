"""Sessionization of debit attempts by contract."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import interval
from duebook.functions.money import total
from duebook.operators.intervals import assign_island_ids
from duebook.rules import DEFAULT_RULES, Rules
from duebook.sources.schemas import COUNT, ID, SUM, TIME, columns
from duebook.sources.scratch import materialize
from duebook.streaming.feed import is_failed_debit, is_payment
from duebook.streaming.history import History, partition_by_day, partition_by_hash
from duebook.streaming.job import Batch, ChangeJob
from duebook.streaming.results import ResultTable

# A gap longer than this between consecutive debit attempts starts a new session.
SESSION_GAP = timedelta(minutes=30)

DEBIT_SESSIONS = columns(
    applyid=ID,
    first_at=TIME,
    last_at=TIME,
    n_paid=COUNT,
    n_failed=COUNT,
    paid_amount=SUM,
)


class DebitSessionsJob(ChangeJob):
    """Maintains sessions of payments and failed debits for each contract.

    Each batch is pre-aggregated into tumbling windows of length `SESSION_GAP`, which cannot contain
    a session boundary. This reduces even a hot contract to a few rows per day. These partial
    sessions are then merged with the contract's earlier ones, so a late change can bridge two
    sessions. Spark's built-in session windows cannot update a session after emitting it.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ):
        results = ResultTable(spark, f"{base_dir}/results", DEBIT_SESSIONS, "applyid")
        super().__init__(base_dir, results, partition_by_day("changedat"))
        self.rules = rules
        partition_expr = partition_by_hash(spark, base_dir, "applyid")
        self.pieces = History(
            spark, f"{base_dir}/pieces", DEBIT_SESSIONS, partition_expr, _merged
        )

    def revise(self, batch: Batch) -> None:
        new_partials = materialize(self._per_slot(batch.changes), "slots")
        self.pieces.add(batch.number, new_partials)
        history = self.pieces.up_to(
            batch.number, self.pieces.partitions_of(new_partials)
        )
        self.results.replace(
            batch.number, _merged(history.join(new_partials, "applyid", "left_semi"))
        )

    def _per_slot(self, changes: DataFrame) -> DataFrame:
        is_paid = is_payment()
        attempts = changes.where(
            F.isnotnull("applyid") & (is_paid | is_failed_debit(self.rules))
        )
        single_event_sessions = attempts.select(
            "applyid",
            F.col("changedat").alias("first_at"),
            F.col("changedat").alias("last_at"),
            is_paid.cast("long").alias("n_paid"),
            (~is_paid).cast("long").alias("n_failed"),
            F.when(is_paid, F.col("amount")).alias("paid_amount"),
        )
        window = F.window("first_at", f"{SESSION_GAP.total_seconds()} seconds")
        return (
            single_event_sessions.groupBy("applyid", window)
            .agg(*_session_merge_aggregates())
            .drop("window")
        )


def _merged(pieces: DataFrame) -> DataFrame:
    """Merge each contract's partial sessions that are at most `SESSION_GAP` apart."""
    expires_at = F.col("last_at") + interval(SESSION_GAP)
    sessionized = assign_island_ids(
        pieces, ["applyid"], "first_at", expires_at, "session"
    )
    return sessionized.groupBy("applyid", "session").agg(*_session_merge_aggregates())


def _session_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several sessions into one."""
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_paid").alias("n_paid"),
        F.sum("n_failed").alias("n_failed"),
        total("paid_amount").alias("paid_amount"),
    ]
