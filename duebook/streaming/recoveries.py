"""Matching of failed debits to their recovery payments."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import to_local_epoch_micros, interval
from duebook.operators.running import Accumulator, dispatch_by_group_size, running_min
from duebook.rules import DEFAULT_RULES, Rules
from duebook.sources.schemas import ID, MONEY, TIME, columns
from duebook.sources.scratch import materialize
from duebook.streaming.feed import is_failed_debit, is_payment
from duebook.streaming.history import partition_by_day
from duebook.streaming.job import Batch, ChangeJob, filter_to_changed_charges
from duebook.streaming.results import ResultTable

RECOVERY_PERIOD = timedelta(days=7)

FAILURES = columns(changeid=ID, chargeid=ID, applyid=ID, amount=MONEY, failed_at=TIME)
RECOVERIES = columns(FAILURES, recovery_changeid=ID, recovered_at=TIME)


class RecoveriesJob(ChangeJob):
    """Tracks every failed debit and its recovery payment, once one arrives.

    A change can only affect failures up to one recovery period earlier, and each failure looks
    only one period ahead. A batch reads just those day partitions, so its cost does not grow with
    the stream's history.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ):
        results = ResultTable(spark, f"{base_dir}/results", RECOVERIES, "changeid")
        super().__init__(base_dir, results, partition_by_day("changedat"))
        self.rules = rules

    def revise(self, batch: Batch) -> None:
        day_offsets = range(RECOVERY_PERIOD.days + 1)
        failure_days = {
            day - offset for day in batch.partitions for offset in day_offsets
        }
        scan_days = {day + offset for day in failure_days for offset in day_offsets}
        history = filter_to_changed_charges(
            self.log.up_to(batch.number, scan_days), batch.changes
        )
        matches = failed_debit_recoveries(history, self.rules)
        self.results.replace(
            batch.number,
            matches.where(partition_by_day("failed_at").isin(failure_days)),
        )


def failed_debit_recoveries(
    changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each failed debit to the next payment in log order that falls in its recovery period.

    Avoids joining each failure to every payment on its charge. When event times follow log order,
    checking the next payment is enough. Only out-of-order events require a time range search.
    """
    attempts = changes.where(is_payment() | is_failed_debit(rules)).select(
        "changeid",
        "chargeid",
        "applyid",
        "amount",
        "changedat",
        is_payment().alias("paid"),
    )
    failures = materialize(
        _failures_with_next_payment(attempts, ["chargeid"]), "failures"
    )

    deadline = F.col("changedat") + interval(RECOVERY_PERIOD)
    is_next_in_period = F.col("payment.changedat").between(F.col("changedat"), deadline)
    needs_range_search = (
        ~is_next_in_period & (F.col("soonest") <= deadline)
    ).eqNullSafe(True)
    recovery = F.when(is_next_in_period, F.col("payment"))
    matched = (
        failures.where(~needs_range_search)
        .withColumn("payment", recovery)
        .drop("soonest")
    )
    unresolved = failures.where(needs_range_search).select(attempts.columns)
    if not unresolved.isEmpty():
        matched = matched.unionByName(
            _match_payments_by_time_range(unresolved, attempts.where("paid"))
        )
    return matched.withColumnRenamed("changedat", "failed_at").select(
        *FAILURES.names,
        F.col("payment.changeid").alias("recovery_changeid"),
        F.col("payment.changedat").alias("recovered_at"),
    )


def _failures_with_next_payment(
    attempts: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return deduplicated failures, each with the next `payment` of its group in log order.

    `soonest` holds the earliest event time among all subsequent payments in the group.
    """

    def add_next_payment(df: DataFrame, accumulate: Accumulator) -> DataFrame:
        is_paid = F.col("paid")
        return accumulate(
            df.distinct(),
            group_keys,
            [F.desc("changeid")],
            payment=running_min(F.when(is_paid, F.struct("changeid", "changedat"))),
            soonest=running_min(F.when(is_paid, F.col("changedat"))),
        )

    return dispatch_by_group_size(attempts, group_keys, add_next_payment).where(
        ~F.col("paid")
    )


def _match_payments_by_time_range(
    failures: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add the recovery `payment` to each failure, even when event times are out of order.

    Uses dyadic interval decomposition, with time buckets of 1, 2, 4, ... microseconds. A recovery
    period is covered exactly by the first and last full bucket of each size inside it, and a
    payment falls in one bucket of each size. Within a shared bucket only log order matters, so
    the next payment is the match.
    """
    period_micros = RECOVERY_PERIOD // timedelta(microseconds=1)
    levels = F.explode(F.sequence(F.lit(0), F.lit(period_micros.bit_length() - 1)))
    first_bucket = F.expr("shiftright(micros - 1, level) + 1")
    last_bucket = F.expr(f"shiftright(micros + {period_micros} + 1, level) - 1")
    buckets = F.when(F.col("paid"), F.array(F.expr("shiftright(micros, level)"))).when(
        first_bucket <= last_bucket, F.array(first_bucket, last_bucket)
    )
    bucketed_attempts = (
        failures.unionByName(filter_to_changed_charges(payments, failures))
        .withColumn("micros", to_local_epoch_micros("changedat"))
        .withColumn("level", levels)
        .withColumn("cell", F.explode(buckets))
    )
    bucket_matches = _failures_with_next_payment(
        bucketed_attempts, ["chargeid", "level", "cell"]
    )
    return bucket_matches.groupBy(failures.columns).agg(
        F.min("payment").alias("payment")
    )
