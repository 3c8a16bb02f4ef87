"""Running balances, payment allocation and audit sampling over ordered ledger entries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.charges import is_unpaid
from duebook.functions.money import TOTAL_TYPE, total
from duebook.operators.running import (
    Accumulator,
    with_range_partitioned_aggregates,
    dispatch_by_group_size,
    running_min,
    running_sum,
)

SAMPLING_INTERVAL = 100_000


def running_balance(charges: DataFrame, run_day: date) -> DataFrame:
    """Return debits (due) and credits (paid) up to the run day, with the running contract balance.

    Within a day, debits sort before credits, and ties are broken by charge id.
    """

    def build_journal(df: DataFrame, accumulate: Accumulator) -> DataFrame:
        is_credit = F.col("side") == 1
        signed_amount = F.when(is_credit, -F.col("amount")).otherwise(F.col("amount"))
        sort_keys = ["entry_day", "side", "chargeid"]
        sides = F.posexplode(F.array("due_day", "paid_day")).alias("side", "entry_day")
        entries = (
            df.select("*", sides)
            .where(F.col("entry_day") <= run_day)
            .groupBy("applyid", *sort_keys)
            .agg(total(signed_amount).alias("entry_amount"))
        )
        with_balance = accumulate(
            entries, ["applyid"], sort_keys, balance=running_sum("entry_amount")
        )
        side = F.when(is_credit, "credit").otherwise("debit")
        return with_balance.withColumns(
            {"side": side, "balance": F.col("balance").cast(TOTAL_TYPE)}
        )

    posted_charges = charges.where(F.least("due_day", "paid_day") <= run_day)
    return dispatch_by_group_size(
        posted_charges.dropna(subset=["applyid", "amount"]), ["applyid"], build_journal
    )


def oldest_first_allocation(instalments: DataFrame) -> DataFrame:
    """Return the amount of each receipt allocated to each due day, oldest due first (FIFO)."""
    return dispatch_by_group_size(
        instalments.where(F.col("amount") > 0), ["applyid"], _allocate_receipts
    )


def monetary_unit_sample(
    charges: DataFrame,
    interval: int = SAMPLING_INTERVAL,
    first_point: int | None = None,
) -> DataFrame:
    """Select an audit sample of unpaid charges, with probability proportional to amount.

    Amounts are accumulated in charge id order, and a charge is selected if its cumulative range
    contains a selection point. Points are `interval` apart and start at `first_point`, which
    defaults to half an interval.
    """
    if first_point is None:
        first_point = interval // 2
    if not 0 < first_point <= interval:
        raise ValueError("the first selection point must lie within the first interval")

    population = (
        charges.where(is_unpaid() & (F.col("amount") > 0))
        .groupBy("chargeid")
        .agg(F.min("applyid").alias("applyid"), total("amount").alias("book_value"))
    )
    cumulative = with_range_partitioned_aggregates(
        population, by=[], order=["chargeid"], running_value=running_sum("book_value")
    )

    def count_points_up_to(position: str) -> Column:
        shifted = f"({position} + {interval - first_point})"
        # Decimal division is slow, so use it only as a fallback for totals that overflow BIGINT.
        bigint_quotient = f"try_cast({shifted} AS BIGINT) div {interval}"
        return F.expr(f"coalesce({bigint_quotient}, {shifted} div {interval})")

    n_hits = count_points_up_to("running_value") - count_points_up_to(
        "running_value - book_value"
    )
    return (
        cumulative.withColumn("running_value", F.col("running_value").cast(TOTAL_TYPE))
        .withColumn("n_hits", n_hits)
        .where(F.col("n_hits") > 0)
    )


def _allocate_receipts(instalments: DataFrame, accumulate: Accumulator) -> DataFrame:
    """Allocate a contract's receipts to its dues by intersecting their cumulative amount ranges.

    Each segment ends where a due or a receipt ends, and belongs to the nearest due and the
    nearest receipt that end at or after that point. A sweep in descending order finds both, which
    avoids joining dues to receipts.
    """
    event_times = F.array(F.col("due_day").cast("timestamp_ntz"), "paid_time")
    is_due = F.col("side") == 0
    is_receipt = F.col("side") == 1
    events = (
        instalments.select(
            "applyid", "amount", F.posexplode(event_times).alias("side", "at")
        )
        .where(F.isnotnull("at"))
        .groupBy("applyid", "side", "at")
        .agg(total("amount").alias("amount"))
    )
    cumulative = accumulate(
        events,
        ["applyid"],
        ["side", "at"],
        dues=running_sum(F.when(is_due, F.col("amount"))),
        receipts=running_sum(F.when(is_receipt, F.col("amount"))),
    ).select(*events.columns, F.coalesce("receipts", "dues").alias("end"))

    start = F.col("end") - F.col("amount")
    segments = accumulate(
        cumulative,
        ["applyid"],
        [F.desc("end"), "side"],
        due_at=running_min(F.when(is_due, F.col("at"))),
        due_start=running_min(F.when(is_due, start)),
        paid_at=running_min(F.when(is_receipt, F.col("at"))),
        paid_start=running_min(F.when(is_receipt, start)),
    )
    due_day = F.col("due_at").cast("date")
    return (
        segments.dropna(subset=["due_at", "paid_at"])
        .select(
            "applyid",
            "paid_at",
            due_day.alias("due_day"),
            (F.col("end") - F.greatest("due_start", "paid_start"))
            .cast(TOTAL_TYPE)
            .alias("allocated"),
            F.datediff("paid_at", due_day).alias("days_late"),
        )
        .where(F.col("allocated") > 0)
    )
