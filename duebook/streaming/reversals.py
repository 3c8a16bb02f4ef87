"""Alerts for payment reversals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.running import Accumulator, dispatch_by_group_size, previous_max
from duebook.operators.skew import lookup_join
from duebook.plans.ingest.ledger_changes import DELETE
from duebook.sources.schemas import ID, MONEY, TIME, columns
from duebook.sources.scratch import materialize
from duebook.streaming.history import partition_by_hash
from duebook.streaming.job import Batch, ChangeJob, filter_to_changed_charges
from duebook.streaming.results import ResultTable

REVERSALS = columns(
    changeid=ID,
    chargeid=ID,
    applyid=ID,
    amount=MONEY,
    reversed_at=TIME,
    was_paid_at=TIME,
)


class ReversalsJob(ChangeJob):
    """Maintains an alert for every change that reverts a charge from paid to unpaid.

    An alert is retracted if a late change shows that it belongs to a different change. The
    `ledger` snapshot is read only on the first start, to seed the log with its payment times.
    The log is partitioned by charge.
    """

    def __init__(self, ledger: DataFrame, base_dir: str):
        results = ResultTable(
            ledger.sparkSession, f"{base_dir}/results", REVERSALS, "chargeid"
        )
        super().__init__(
            base_dir,
            results,
            partition_by_hash(ledger.sparkSession, base_dir, "chargeid"),
        )
        self.ledger = ledger

    def prepare(self) -> None:
        self.log.add(0, self.ledger.select("chargeid", "realpaiddate").dropna())

    def revise(self, batch: Batch) -> None:
        change_log = self.log.up_to(batch.number, batch.partitions)
        history = materialize(
            filter_to_changed_charges(change_log, batch.changes), "known-versions"
        )
        snapshot = history.where(F.isnull("changeid"))
        changes = history.where(F.isnotnull("changeid"))
        affected_keys = batch.changes.select("chargeid").distinct()
        self.results.replace(
            batch.number, payment_reversals(changes, snapshot), affected_keys
        )


def payment_reversals(changes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the non-delete changes that clear a payment time. `ledger` is the initial state."""
    initial_payments = ledger.groupBy("chargeid").agg(
        F.max("realpaiddate").alias("was_paid_at")
    )
    unpaid_changes = dispatch_by_group_size(
        changes, ["chargeid"], _with_previous_change
    ).where(~F.col("deletes") & F.isnull("paid_at"))
    is_first_change = F.isnull("previous")
    was_paid_at = F.when(is_first_change, F.col("was_paid_at")).otherwise(
        F.col("previous.paid_at")
    )
    return (
        lookup_join(unpaid_changes, initial_payments, ["chargeid"], "left")
        .withColumn("was_paid_at", was_paid_at)
        .where(F.isnotnull("was_paid_at"))
        .select(REVERSALS.names)
    )


def _with_previous_change(changes: DataFrame, accumulate: Accumulator) -> DataFrame:
    """Deduplicate changes and add the charge's `previous` change ID and resulting payment time."""
    is_delete = F.col("changetype") == DELETE
    states = changes.select(
        "changeid",
        "chargeid",
        "applyid",
        "amount",
        F.col("changedat").alias("reversed_at"),
        is_delete.alias("deletes"),
        F.when(~is_delete, F.col("realpaiddate")).alias("paid_at"),
    ).distinct()
    previous = previous_max(F.struct("changeid", "paid_at"))
    return accumulate(states, ["chargeid"], ["changeid"], previous=previous)
