"""Daily arrears history. An instalment is in arrears after its due date and before its payment date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import month_start
from duebook.functions.money import TOTAL_TYPE, add_amounts, total
from duebook.operators.calendars import (
    fill_missing_months,
    fill_missing_days,
    cumulative_window,
)
from duebook.operators.intervals import assign_island_ids

_TRANSITIONS = ("fell_overdue", "cured")


def daily_arrears(instalments: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute the overdue amount and the number of overdue instalments and contracts for each day.

    Each arrears interval emits only a start and an end event, rather than one row per day. A
    contract is overdue while its running count of open intervals is above 0.
    """
    intervals = _get_arrears_intervals(instalments, last_day).where(
        F.col("last_day") >= first_day
    )
    start_day = F.greatest("first_day", F.lit(first_day))
    start_event = F.struct(start_day.alias("day"), F.lit(1).alias("sign"))
    end_event = F.struct(
        F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("sign")
    )
    contract_deltas = (
        intervals.select("applyid", "amount", F.inline(F.array(start_event, end_event)))
        .groupBy("applyid", "day")
        .agg(
            F.sum("sign").alias("change"),
            total(F.col("amount") * F.col("sign")).alias("amount"),
        )
        .withColumn("n_open", F.sum("change").over(cumulative_window("day", "applyid")))
    )
    is_overdue = F.col("n_open") > 0
    was_overdue = F.col("n_open") > F.col("change")
    daily_deltas = contract_deltas.groupBy(F.col("day").alias("calendar_day")).agg(
        F.sum("change").alias("n_charges"),
        (F.count_if(is_overdue) - F.count_if(was_overdue)).alias("n_contracts"),
        total("amount").alias("amount"),
    )
    running_window = cumulative_window("calendar_day")
    return fill_missing_days(daily_deltas, "calendar_day", first_day, last_day).select(
        "calendar_day",
        F.sum("n_charges").over(running_window).alias("n_charges"),
        F.sum("n_contracts").over(running_window).alias("n_contracts"),
        F.sum("amount").over(running_window).cast(TOTAL_TYPE).alias("overdue_amount"),
    )


def arrears_roll_forward(
    instalments: DataFrame, first_day: date, last_month_end: date
) -> DataFrame:
    """Compute each month's opening arrears, newly overdue and cured amounts, and closing arrears."""
    first_month = first_day.replace(day=1)
    movement_type = F.col("move")
    amount = F.col("amount")
    # Movements before the first month count towards its balance, but not its movement columns.
    in_reporting_period = F.col("month") >= first_month
    monthly_totals = (
        _get_arrears_intervals(instalments, last_month_end)
        .groupBy(
            month_start("first_day").alias("fell_overdue"),
            month_start("paid_day").alias("cured"),
        )
        .agg(total("amount").alias("amount"))
        .unpivot("amount", _TRANSITIONS, "move", "month")
        .where(F.isnotnull("month"))
        .groupBy(F.greatest("month", F.lit(first_month)).alias("book_month"))
        .agg(
            total(F.when(movement_type == "cured", -amount).otherwise(amount)).alias(
                "net"
            ),
            *[
                total(amount, in_reporting_period & (movement_type == name)).alias(name)
                for name in _TRANSITIONS
            ],
        )
    )
    opening_balance = add_amounts("closing", "cured", -F.col("fell_overdue"))
    return (
        fill_missing_months(monthly_totals, "book_month", first_month, last_month_end)
        .withColumn(
            "closing",
            F.sum("net").over(cumulative_window("book_month")).cast(TOTAL_TYPE),
        )
        .select(
            "book_month", opening_balance.alias("opening"), *_TRANSITIONS, "closing"
        )
    )


def delinquency_episodes(instalments: DataFrame, run_day: date) -> DataFrame:
    """Merge each contract's arrears intervals into continuous episodes, up to the run date."""
    intervals = (
        _get_arrears_intervals(instalments, run_day)
        .groupBy("applyid", "seqno", "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    previous_end = F.lag("last_day").over(
        Window.partitionBy("applyid").orderBy("episode_no")
    )
    return (
        assign_island_ids(
            intervals, ["applyid"], "first_day", F.date_add("last_day", 1), "episode_no"
        )
        .groupBy("applyid", F.col("episode_no").cast("int").alias("episode_no"))
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.count_distinct("seqno").alias("n_terms"),
        )
        .withColumn("ongoing", F.col("last_day") == run_day)
        .withColumn("clean_days_before", F.datediff("first_day", previous_end) - 1)
    )


def _get_arrears_intervals(instalments: DataFrame, cutoff_day: date) -> DataFrame:
    """Return each instalment's arrears interval (`first_day`, `last_day`) up to `cutoff_day`, if any."""
    interval_bounds = {
        "first_day": F.date_add("due_day", 1),
        "last_day": F.least(F.date_sub("paid_day", 1), F.lit(cutoff_day)),
    }
    return instalments.withColumns(interval_bounds).where(
        F.col("first_day") <= F.col("last_day")
    )
