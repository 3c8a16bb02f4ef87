"""Reports on collection rates, payment delays and active payers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.charges import (
    has_type,
    in_regular_term,
    is_matured,
    is_open_on,
    is_owed_penalty,
    is_paid,
    is_unpaid,
    is_upcoming,
    is_waiver,
)
from duebook.functions.dates import month_start, quarter_start
from duebook.functions.money import safe_divide, total
from duebook.operators.calendars import fill_missing_days, cumulative_window
from duebook.rules import DEFAULT_RULES, Rules

GRACE_DAYS = 30
DELAY_PERCENTILES = (50, 90, 99)
PAYER_WINDOW_DAYS = (30, 90)


def collection_rates(instalments: DataFrame, run_day: date) -> DataFrame:
    """Aggregate instalments billed before the run day by due month and payment timing."""
    delay = F.datediff("paid_day", "due_day")
    timing = (
        F.when(is_open_on(run_day), "unpaid")
        .when(delay <= 0, "on_time")
        .when(delay <= GRACE_DAYS, "within_30")
        .otherwise("after_30")
    )
    timing_buckets = ("on_time", "within_30", "after_30", "unpaid")
    return (
        instalments.where(~is_upcoming(run_day))
        .groupBy("due_day", timing.alias("timing"))
        .agg(F.count("*").alias("n_charges"), total("amount").alias("amount"))
        .groupBy(month_start("due_day").alias("due_month"))
        .agg(
            F.sum("n_charges").alias("n_charges"),
            total("amount").alias("billed"),
            *[
                total("amount", F.col("timing") == name).alias(name)
                for name in timing_buckets
            ],
        )
        .withColumn(
            "collection_rate", safe_divide(F.col("billed") - F.col("unpaid"), "billed")
        )
    )


def fee_recovery(charges: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum collected, released and outstanding amounts by fee type and due quarter."""
    fee_kind = (
        F.when(has_type(rules.penalty), "penalty")
        .when(has_type(rules.legal_fee), "legal")
        .otherwise("collection")
    )
    is_released = has_type(rules.penalty) & ~is_owed_penalty(rules)
    return (
        charges.where(has_type(rules.penalty + rules.legal_fee + rules.collection_fee))
        .groupBy(
            fee_kind.alias("fee_kind"), quarter_start("due_day").alias("due_quarter")
        )
        .agg(
            F.count("*").alias("n_charges"),
            F.count_distinct("applyid").alias("n_contracts"),
            total("amount").alias("charged"),
            total("amount", is_paid()).alias("collected"),
            total("amount", is_unpaid() & is_released).alias("released"),
            total("amount", is_unpaid() & ~is_released).alias("owed"),
        )
    )


def hidden_arrears(
    charges: DataFrame, run_day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report unpaid, past-due instalments excluded from the overdue measures, with the reason.

    Waivers are grouped with their term in the aggregation, so this needs one scan and no self-join.
    """
    is_late = has_type(rules.instalment) & is_unpaid() & ~is_upcoming(run_day)
    is_unbilled = ~is_matured(run_day).eqNullSafe(True)
    reason = F.when(in_regular_term(), F.when(is_unbilled, "billing_month")).otherwise(
        "no_term"
    )
    terms = (
        charges.where(F.isnotnull("applyid") & (is_late | is_waiver(rules)))
        .groupBy("applyid", "seqno", F.when(is_late, reason).alias("reason"))
        .agg(
            F.bool_or(is_waiver(rules)).alias("waived"),
            F.count_if(is_late).alias("n_charges"),
            total("amount", is_late).alias("amount"),
            F.min(F.when(is_late, F.col("due_day"))).alias("due_day"),
        )
    )
    return (
        terms.withColumn(
            "reason", F.coalesce("reason", F.when(F.col("waived"), "waived"))
        )
        .where(F.isnotnull("reason") & (F.col("n_charges") > 0))
        .groupBy("applyid", "reason")
        .agg(
            F.sum("n_charges").alias("n_charges"),
            total("amount").alias("hidden_amount"),
            F.datediff(F.lit(run_day), F.min("due_day")).alias("max_days_late"),
        )
    )


def delay_quantiles(instalments: DataFrame) -> DataFrame:
    """Compute delay percentiles for instalments paid late, per due month and overall (null month).

    Delays are whole days, so a histogram is as compact and mergeable as a quantile sketch while
    giving exact quantiles.
    """
    month = month_start("due_day").alias("due_month")
    delay = F.col("delay")
    histogram = (
        instalments.select(month, F.datediff("paid_day", "due_day").alias("delay"))
        .where(delay > 0)
        .groupingSets([["due_month", "delay"], ["delay"]], "due_month", "delay")
        .agg(F.count("*").alias("n"))
    )
    counts = {
        "n_up_to": F.sum("n").over(cumulative_window("delay", "due_month")),
        "n_late": F.sum("n").over(Window.partitionBy("due_month")),
    }
    quantiles = [
        F.min(F.when(F.col("n_up_to") * 100 >= F.col("n_late") * p, delay)).alias(
            f"p{p}"
        )
        for p in DELAY_PERCENTILES
    ]
    return histogram.withColumns(counts).groupBy("due_month", "n_late").agg(*quantiles)


def active_payers(charges: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count daily payments and distinct paying contracts over rolling 30- and 90-day windows.

    A contract is active from a payment date until the window expires or its next payment date,
    whichever comes first. A running sum of interval starts and ends gives exact counts without
    exploding each payment into a row per day of the window.
    """
    next_payment = F.lead("paid_day").over(
        Window.partitionBy("applyid").orderBy("paid_day")
    )
    gap_days = F.least(
        F.datediff(next_payment, "paid_day"), F.lit(max(PAYER_WINDOW_DAYS))
    )
    active_intervals = (
        charges.where(F.isnotnull("applyid") & (F.col("paid_day") <= last_day))
        .groupBy("applyid", "paid_day")
        .count()
        .withColumn("pause", gap_days)
        .groupBy("paid_day", "pause")
        .agg(F.count("*").alias("n_payers"), F.sum("count").alias("n_payments"))
    )

    n_payers = F.col("n_payers")
    payments_in_range = F.when(F.col("paid_day") >= first_day, F.col("n_payments"))
    deltas = [(F.col("paid_day"), "n_payments", payments_in_range)]
    payer_windows = {f"payers_{days}": days for days in PAYER_WINDOW_DAYS}
    for name, days in payer_windows.items():
        end_day = F.date_add("paid_day", F.least("pause", F.lit(days)))
        deltas += [(F.col("paid_day"), name, n_payers), (end_day, name, -n_payers)]
    delta_structs = [
        F.struct(day.alias("day"), F.lit(name).alias("figure"), delta.alias("change"))
        for day, name, delta in deltas
    ]
    daily_deltas = (
        active_intervals.select(F.inline(F.array(*delta_structs)))
        .groupBy(F.greatest("day", F.lit(first_day)).alias("calendar_day"))
        .agg(
            *[
                F.sum(F.when(F.col("figure") == name, F.col("change"))).alias(name)
                for name in ("n_payments", *payer_windows)
            ]
        )
    )
    return fill_missing_days(
        daily_deltas, "calendar_day", first_day, last_day
    ).withColumns(
        {
            name: F.sum(name).over(cumulative_window("calendar_day"))
            for name in payer_windows
        }
    )
