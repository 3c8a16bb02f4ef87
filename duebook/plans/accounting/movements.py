"""Monthly movements of principal, interest and cash."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.charges import has_type, is_paid
from duebook.functions.dates import month_start, calendar_months_between
from duebook.functions.money import TOTAL_TYPE, add_amounts, total
from duebook.operators.calendars import fill_missing_months, cumulative_window
from duebook.rules import DEFAULT_RULES, Rules

_REPAYMENTS = ("repaid_early", "repaid_on_time", "repaid_late")


def principal_roll_forward(
    instalments: DataFrame,
    first_day: date,
    last_month_end: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each month's opening principal, originations, repayments and closing principal.

    A contract's full principal is added in the month of its first due date. Each repayment is
    deducted in the month it was paid, or in the month the principal was added if that is later.
    """
    monthly_principal = (
        instalments.where(has_type(rules.capital) & F.isnotnull("amount"))
        .groupBy(
            "applyid",
            month_start("due_day").alias("due"),
            month_start("paid_day").alias("paid"),
        )
        .agg(total("amount").alias("amount"))
        .withColumn("entered", F.min("due").over(Window.partitionBy("applyid")))
    )
    repayment_month = F.when(F.isnotnull("paid"), F.greatest("paid", "entered"))
    repayment_timing = (
        F.when(F.col("due") > repayment_month, "repaid_early")
        .when(F.col("due") == repayment_month, "repaid_on_time")
        .otherwise("repaid_late")
    )
    origination_event = F.struct(
        F.col("entered").alias("month"), F.lit("added").alias("move")
    )
    repayment_event = F.struct(
        F.col("left").alias("month"), F.col("timing").alias("move")
    )
    movements = (
        monthly_principal.groupBy(
            "entered", repayment_month.alias("left"), repayment_timing.alias("timing")
        )
        .agg(total("amount").alias("amount"))
        .select("amount", F.inline(F.array(origination_event, repayment_event)))
        .where(F.isnotnull("month"))
    )

    # Movements before the first month count towards its balance, but not its movement columns.
    first_month = first_day.replace(day=1)
    reported_movement = F.when(F.col("month") >= first_month, F.col("move"))
    signed_amount = F.when(F.col("move") == "added", F.col("amount")).otherwise(
        -F.col("amount")
    )
    monthly_totals = movements.groupBy(
        F.greatest("month", F.lit(first_month)).alias("book_month")
    ).agg(
        total(signed_amount).alias("net"),
        *[
            total("amount", reported_movement == name).alias(name)
            for name in ("added", *_REPAYMENTS)
        ],
    )
    opening_balance = (
        F.col("closing") - F.col("added") + add_amounts(*_REPAYMENTS)
    ).cast(TOTAL_TYPE)
    return (
        fill_missing_months(monthly_totals, "book_month", first_month, last_month_end)
        .withColumn(
            "closing",
            F.sum("net").over(cumulative_window("book_month")).cast(TOTAL_TYPE),
        )
        .select(
            "book_month",
            opening_balance.alias("opening"),
            "added",
            *_REPAYMENTS,
            "closing",
        )
    )


def interest_accrual(instalments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute interest per calendar month, accrued straight-line by day between due dates."""
    previous_due = F.lag("due_day").over(
        Window.partitionBy("applyid").orderBy("due_day")
    )
    period_start = F.date_add(
        F.coalesce("previous_due", F.add_months("due_day", -1)), 1
    )
    accrual_periods = (
        instalments.where(has_type(rules.interest) & (F.col("amount") > 0))
        .groupBy("applyid", "due_day")
        .agg(total("amount").alias("amount"))
        .withColumn("previous_due", previous_due)
        .groupBy("previous_due", "due_day")
        .agg(F.count("*").alias("n_contracts"), total("amount").alias("amount"))
        .withColumn("first_day", period_start)
    )

    month = F.col("book_month")
    overlap_start = F.greatest("first_day", month)
    overlap_end = F.least("due_day", F.last_day(month))
    accrual_fraction = (F.datediff(overlap_end, overlap_start) + 1) / (
        F.datediff("due_day", "first_day") + 1
    )
    # A contract's periods are contiguous, so count it only in the first one that overlaps the month.
    already_counted = F.col("previous_due") >= month
    month_offset = F.explode(
        F.sequence(F.lit(0), calendar_months_between("due_day", "first_day"))
    )
    return (
        accrual_periods.withColumn("offset", month_offset)
        .withColumn("book_month", F.add_months(month_start("first_day"), "offset"))
        .groupBy("book_month")
        .agg(
            F.sum(F.when(already_counted, 0).otherwise(F.col("n_contracts"))).alias(
                "n_contracts"
            ),
            F.sum(F.col("amount").cast("double") * accrual_fraction).alias("accrued"),
            total("amount", month_start("due_day") == month).alias("billed"),
        )
    )


def receipts_by_owning_funder(
    charges: DataFrame, contracts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate monthly payments by the funder that owned the contract on the payment date.

    Payments that predate a contract's first register entry are attributed to its first owner.
    The as-of join aggregates both sides to one row per contract and day, then unions them and
    forward-fills the owner.
    """
    amount_columns = ("principal", "interest", "other_amount")
    is_instalment = F.coalesce(has_type(rules.instalment), F.lit(False))
    payments = (
        charges.where(is_paid())
        .groupBy("applyid", F.col("paid_day").alias("day"))
        .agg(
            F.count("*").alias("n_payments"),
            total("amount", has_type(rules.capital)).alias("principal"),
            total("amount", has_type(rules.interest)).alias("interest"),
            total("amount", ~is_instalment).alias("other_amount"),
        )
    )
    owners = (
        contracts.dropna(subset=["applyid", "fininstid"])
        .groupBy("applyid", F.col("dt").alias("day"))
        .agg(F.min("fininstid").alias("owner"))
    )

    contract_window = Window.partitionBy("applyid").orderBy("day", F.isnull("owner"))
    running_window = contract_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = contract_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_owner = F.last("owner", ignorenulls=True).over(running_window)
    first_owner = F.first("owner", ignorenulls=True).over(unbounded_window)
    return (
        payments.unionByName(owners, allowMissingColumns=True)
        .withColumn("fininstid", F.coalesce(latest_owner, first_owner))
        .where(F.isnotnull("n_payments"))
        .groupBy(month_start("day").alias("paid_month"), "fininstid")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            *[total(name).alias(name) for name in amount_columns],
        )
    )
