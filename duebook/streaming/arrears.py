"""Incrementally update each contract's arrears measures between full runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.charges import in_regular_term, is_billed, is_unpaid
from duebook.functions.money import split_column_names, partial_sums
from duebook.operators.keys import newest_per_key
from duebook.plans.ingest.ledger_changes import apply_ledger_changes, get_active_charges
from duebook.plans.snapshot.measures import (
    ARREARS,
    TERM_AGGREGATORS,
    arrears_contributions,
    with_cents,
)
from duebook.plans.snapshot.parts import aggregate_arrears
from duebook.rules import DEFAULT_RULES, Rules
from duebook.sources.ledger import normalize_schedule
from duebook.sources.scratch import materialize
from duebook.streaming.history import History, partition_by_hash
from duebook.streaming.job import Batch, ChangeJob, filter_to_changed_charges
from duebook.streaming.results import ResultTable

# Charges with the same grouping keys differ only in amount. `unpriced_type` is the type of a
# charge with a null amount, which determines whether a sum is null.
_AGGREGATION_KEYS = (
    "applyid",
    "seqno",
    *TERM_AGGREGATORS,
    "billed_in",
    "unpriced_type",
)


class ArrearsJob(ChangeJob):
    """Incrementally maintains `arrears_summary` for `run_day` from changes to a `ledger` export.

    The export is read only on the first start. It seeds the change log, partitioned by charge,
    and the per-term partial aggregates (`tallies`), partitioned by contract. Each batch retracts
    the old version of every changed charge from the aggregates, adds the new version, and then
    recomputes the affected contracts from their aggregates.

    The aggregates do not depend on the run date, so the job can resume from the same directory
    with a different `run_day`, computing separate results in one pass over the aggregates.
    Resuming with different `rules` is not supported.
    """

    def __init__(
        self,
        ledger: DataFrame,
        folder: str,
        run_day: date,
        rules: Rules = DEFAULT_RULES,
    ):
        spark = ledger.sparkSession
        self.ledger = ledger
        self.run_day = run_day
        self.rules = rules
        self.opening = self._tally(ledger.withColumn("n_charges", F.lit(1)))
        contract_partition = partition_by_hash(spark, folder, "applyid")
        self.tallies = History(
            spark,
            f"{folder}/tallies",
            self.opening.schema,
            contract_partition,
            _merge_partial_aggregates,
        )
        schema = self._arrears(self.opening).schema
        results = ResultTable(spark, f"{folder}/results/{run_day}", schema, "applyid")
        super().__init__(folder, results, partition_by_hash(spark, folder, "chargeid"))

    def prepare(self) -> None:
        self.log.add(0, self.ledger.drop("applycd"))
        self.tallies.add(0, self.opening)
        latest_version = self.tallies.last_number()
        self.results.start_from(
            latest_version, self._arrears(self.tallies.up_to(latest_version))
        )

    def revise(self, batch: Batch) -> None:
        deltas_df = materialize(
            self._tally(self._versions_swapped(batch)), "corrections"
        )
        self.tallies.add(batch.number, deltas_df)
        affected_ids_df = deltas_df.select("applyid").distinct()
        aggregates_df = self.tallies.up_to(
            batch.number, self.tallies.partitions_of(deltas_df)
        )
        arrears_df = self._arrears(
            aggregates_df.join(affected_ids_df, "applyid", "left_semi")
        )
        self.results.replace(batch.number, arrears_df, affected_ids_df)

    def _versions_swapped(self, batch: Batch) -> DataFrame:
        """Return before images (`n_charges` = -1) and after images (+1) of the changed charges."""
        log_df = self.log.up_to(batch.number - 1, batch.partitions)
        history_df = materialize(
            filter_to_changed_charges(log_df, batch.changes), "known-versions"
        )
        export_df = history_df.where(F.isnull("changeid"))
        prior_changes_df = history_df.where(F.isnotnull("changeid"))
        before_df = apply_ledger_changes(export_df, prior_changes_df)
        after_df = newest_per_key(
            prior_changes_df.unionByName(batch.changes), ["chargeid"], ["changeid"]
        )
        retractions_df = get_active_charges(before_df).withColumn(
            "n_charges", F.lit(-1)
        )
        return retractions_df.unionByName(
            get_active_charges(after_df).withColumn("n_charges", F.lit(1))
        )

    def _tally(self, ledger: DataFrame) -> DataFrame:
        """Build partial aggregates, treating unpaid charges as past due regardless of due date."""
        signed_df = ledger.withColumn("amount", F.col("amount") * F.col("n_charges"))
        derived_columns = arrears_contributions(is_unpaid(), self.rules) | {
            "billed_in": F.when(is_unpaid(), F.col("repaymonth")),
            "unpriced_type": F.when(is_unpaid() & F.isnull("amount"), F.col("paytype")),
        }
        charges = with_cents(normalize_schedule(signed_df).where(in_regular_term()))
        return _merge_partial_aggregates(charges.withColumns(derived_columns))

    def _arrears(self, tallies: DataFrame) -> DataFrame:
        """Compute arrears as of the run date. Only billed amounts due before then are overdue."""
        is_overdue = (F.col("last_past_due") < self.run_day) & is_billed(
            self.run_day, "billed_in"
        )
        overdue_columns = (
            "last_past_due",
            "lowest_flag",
            *split_column_names(*ARREARS),
        )
        due_or_waived_df = tallies.where(
            (F.col("first_due") < self.run_day) | F.col("waived")
        )
        # Few rows remain per contract after merging, so one shuffle serves both later aggregations.
        current_df = (
            _merge_partial_aggregates(due_or_waived_df)
            .where(F.col("n_charges") > 0)
            .repartition("applyid")
        )
        contributions_df = current_df.withColumns(
            {name: F.when(is_overdue, F.col(name)) for name in overdue_columns}
        )
        return aggregate_arrears(contributions_df, self.run_day, self.rules)


def _merge_partial_aggregates(tallies: DataFrame) -> DataFrame:
    n_charges = F.sum("n_charges").alias("n_charges")
    return tallies.groupBy(*_AGGREGATION_KEYS).agg(n_charges, *partial_sums(*ARREARS))
