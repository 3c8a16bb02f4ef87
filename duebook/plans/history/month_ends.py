"""Historical month-end contract states and the transitions between them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.aging import SETTLED, aging_bucket
from duebook.functions.charges import has_type
from duebook.functions.dates import clamp, count_months, calendar_months_between
from duebook.functions.money import TOTAL_TYPE, coalesce_zero, safe_divide, total
from duebook.rules import DEFAULT_RULES, Rules

PROFILE_MONTHS = 24
WORST_STATUS_CODE = 7


def month_end_delinquency(
    instalments: DataFrame,
    first_day: date,
    last_month_end: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute days past due, principal and arrears for each active contract at every month end.

    A contract is active from its first due date for as long as it has an open instalment. To avoid
    a cross join of instalments and month ends, running totals are computed per contract in reverse
    chronological order: an instalment is added at its payment month, and its arrears are subtracted
    at the month it became overdue.
    """
    n_months = count_months(first_day, last_month_end)
    start = F.lit(first_day)
    instalment_groups = (
        _with_month_numbers(instalments, start, n_months)
        .groupBy("applyid", "late_from", "open_until")
        .agg(
            F.min("due_day").alias("due_day"),
            total("amount", has_type(rules.capital)).alias("capital"),
            total("amount", F.isnotnull("late_from")).alias("arrears"),
        )
    )
    is_add_event = F.col("until") == F.col("open_until")
    events = instalment_groups.withColumn(
        "until", F.explode(F.array("open_until", "late_from"))
    )

    contract_window = Window.partitionBy("applyid")
    descending_window = contract_window.orderBy(F.desc("until"))
    running_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_active_month = _month_number(
        F.min("due_day").over(unbounded_window), start, n_months
    )
    arrears_delta = F.when(is_add_event, F.col("arrears")).otherwise(-F.col("arrears"))
    intervals = events.where(F.isnotnull("until")).select(
        "applyid",
        F.greatest(F.lead("until").over(descending_window), first_active_month).alias(
            "since"
        ),
        "until",
        F.min("due_day").over(running_window).alias("oldest_open"),
        F.sum(F.when(is_add_event, F.col("capital")))
        .over(running_window)
        .alias("principal"),
        F.sum(arrears_delta).over(running_window).alias("overdue_amount"),
    )

    month_end = F.last_day(F.add_months(start, "month"))
    days_past_due = F.greatest(F.datediff(month_end, "oldest_open"), F.lit(0))
    return (
        intervals.where(F.col("since") < F.col("until"))
        .withColumn("month", F.explode(F.sequence("since", F.col("until") - 1)))
        .select(
            "applyid",
            month_end.alias("month_end"),
            days_past_due.alias("overduedays"),
            aging_bucket(days_past_due).alias("bucket"),
            F.col("principal").cast(TOTAL_TYPE),
            F.col("overdue_amount").cast(TOTAL_TYPE),
        )
    )


def roll_rates(
    instalments: DataFrame, first_day: date, last_month_end: date
) -> DataFrame:
    """Compute aging bucket transition rates for active contracts between consecutive month ends."""
    next_bucket = F.lead("bucket", default=SETTLED).over(
        Window.partitionBy("applyid").orderBy("month_end")
    )
    from_bucket_total = F.sum("n_contracts").over(
        Window.partitionBy("month_end", "from_bucket")
    )
    return (
        month_end_delinquency(instalments, first_day, last_month_end)
        .select(
            "month_end",
            F.col("bucket").alias("from_bucket"),
            next_bucket.alias("to_bucket"),
        )
        .where(F.col("month_end") < last_month_end)
        .groupBy("month_end", "from_bucket", "to_bucket")
        .agg(F.count("*").alias("n_contracts"))
        .withColumn("roll_rate", safe_divide("n_contracts", from_bucket_total))
    )


def payment_history_profile(instalments: DataFrame, last_month_end: date) -> DataFrame:
    """Encode each contract's last 24 month-end statuses as one character each, oldest first.

    `/` is before the first due date, `C` is paid off, `N` is not overdue, and a digit is the number
    of overdue terms, capped at 7.
    """
    start = F.add_months(F.lit(last_month_end), 1 - PROFILE_MONTHS)
    overdue_term = F.when(F.isnotnull("late_from"), F.col("seqno"))
    # Bit m is set if the term is overdue at month end m.
    overdue_bitmask = F.expr("shiftleft(1L, open_until) - shiftleft(1L, late_from)")
    month_indices = range(PROFILE_MONTHS)
    contract_history = (
        _with_month_numbers(instalments, start, PROFILE_MONTHS)
        .groupBy("applyid", overdue_term)
        .agg(
            F.min("due_day").alias("due_day"),
            F.max("open_until").alias("open_until"),
            coalesce_zero(F.bit_or(overdue_bitmask)).alias("late_months"),
        )
        .groupBy("applyid")
        .agg(
            _month_number(F.min("due_day"), start, PROFILE_MONTHS).alias("due_from"),
            F.max("open_until").alias("open_until"),
            F.array(
                [F.sum(F.getbit("late_months", F.lit(m))) for m in month_indices]
            ).alias("n_late"),
        )
    )

    def cap_overdue_count(n_late: Column) -> Column:
        return F.least(n_late, F.lit(WORST_STATUS_CODE)).cast("int")

    def encode_status(n_late: Column, month_index: Column) -> Column:
        return (
            F.when(month_index < F.col("due_from"), "/")
            .when(month_index >= F.col("open_until"), "C")
            .when(n_late == 0, "N")
            .otherwise(cap_overdue_count(n_late).cast("string"))
        )

    return contract_history.select(
        "applyid",
        F.array_join(F.transform("n_late", encode_status), "").alias("profile"),
        F.size(F.filter("n_late", lambda n_late: n_late > 0)).alias("months_late"),
        cap_overdue_count(F.array_max("n_late")).alias("worst"),
    )


def _with_month_numbers(
    instalments: DataFrame, start: Column, n_months: int
) -> DataFrame:
    """Add the month-end indices at which each instalment changes state.

    An instalment is open at indices below `open_until` and overdue in [`late_from`, `open_until`).
    `late_from` is null if it is not overdue at any reported month end.
    """
    late_from = _month_number(F.date_add("due_day", 1), start, n_months)
    return instalments.withColumns(
        {
            "open_until": _month_number("paid_day", start, n_months),
            "late_from": late_from,
        }
    ).withColumn(
        "late_from",
        F.when(F.col("late_from") < F.col("open_until"), F.col("late_from")),
    )


def _month_number(day: Column | str, start: Column, n_months: int) -> Column:
    """Return the 0-based index of the first reported month end on or after `day`, else `n_months`."""
    return clamp(calendar_months_between(day, start), 0, n_months)
