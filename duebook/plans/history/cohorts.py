"""Cohort analysis of delinquency, cures, recoveries and early settlements."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.aging import DELINQUENCY_THRESHOLD_DAYS, DEFAULT_THRESHOLD_DAYS
from duebook.functions.charges import (
    first_day_exceeding_dpd,
    has_type,
    is_open_on,
    is_paid,
)
from duebook.functions.dates import month_start, calendar_months_between, quarter_start
from duebook.functions.money import coalesce_zero, safe_divide, total
from duebook.operators.calendars import explode_cohort_ages, cumulative_window
from duebook.rules import DEFAULT_RULES, Rules


def vintage_curves(
    instalments: DataFrame, first_day: date, last_month_end: date
) -> DataFrame:
    """Compute the share of contracts ever over 30 days past due, by first due month and age."""
    vintage = month_start(F.min("due_day"))
    delinquency_age = calendar_months_between(
        F.min(first_day_exceeding_dpd(DELINQUENCY_THRESHOLD_DAYS)), vintage
    )
    n_delinquent = F.when(F.col("bad_age") <= F.col("age_months"), F.col("count"))
    return (
        instalments.groupBy("applyid")
        .agg(vintage.alias("vintage"), delinquency_age.alias("bad_age"))
        .where(F.col("vintage").between(first_day.replace(day=1), last_month_end))
        .groupBy("vintage", "bad_age")
        .count()
        .withColumn("age_months", explode_cohort_ages("vintage", last_month_end))
        .groupBy("vintage", "age_months")
        .agg(
            F.sum("count").alias("n_contracts"),
            coalesce_zero(F.sum(n_delinquent)).alias("n_bad"),
        )
        .withColumn("bad_rate", safe_divide("n_bad", "n_contracts"))
    )


def first_payment_default(
    instalments: DataFrame, contracts: DataFrame, run_day: date
) -> DataFrame:
    """Compute the first payment default rate (over 30 days late) by quarter and original funder."""
    observation_day = F.date_add("due_day", DELINQUENCY_THRESHOLD_DAYS + 1)
    first_terms = _aggregate_by_term(instalments.where(F.col("seqno") == 1)).where(
        observation_day <= run_day
    )
    earliest_record = F.min(F.struct("dt", F.isnull("fininstid"), "fininstid"))
    original_funders = contracts.groupBy("applyid").agg(
        earliest_record["fininstid"].alias("fininstid")
    )
    return (
        first_terms.join(original_funders, "applyid", "left")
        .groupBy(quarter_start("due_day").alias("due_quarter"), "fininstid")
        .agg(
            F.count("*").alias("n_contracts"),
            F.count_if(is_open_on(observation_day)).alias("n_defaulted"),
        )
        .withColumn("default_rate", safe_divide("n_defaulted", "n_contracts"))
    )


def cure_curve(instalments: DataFrame, run_day: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of late terms still unpaid, by days past due.

    Terms that are still open on the run date are right-censored at that date, not excluded.
    """
    is_censored = is_open_on(run_day)
    days_late = F.datediff(F.least("paid_day", F.lit(run_day)), "due_day")
    n_cured_or_censored = F.col("n_cured") + F.col("n_censored")
    conditional_survival = 1 - safe_divide("n_cured", "n_at_risk")
    return (
        _aggregate_by_term(instalments)
        .where(days_late > 0)
        .groupBy(days_late.alias("days_late"))
        .agg(
            F.count_if(~is_censored).alias("n_cured"),
            F.count_if(is_censored).alias("n_censored"),
        )
        .withColumn(
            "n_at_risk",
            F.sum(n_cured_or_censored).over(cumulative_window(F.desc("days_late"))),
        )
        .select(
            "days_late",
            "n_at_risk",
            "n_cured",
            "n_censored",
            F.product(conditional_survival)
            .over(cumulative_window("days_late"))
            .alias("still_unpaid"),
        )
    )


def recovery_curves(
    instalments: DataFrame,
    first_day: date,
    last_month_end: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute cumulative recoveries of defaulted principal, by default month and months elapsed."""
    contract_window = Window.partitionBy("applyid")
    exposures = (
        instalments.groupBy("applyid", "paid_day")
        .agg(
            F.min(first_day_exceeding_dpd(DEFAULT_THRESHOLD_DAYS)).alias("default_day"),
            total("amount", has_type(rules.capital)).alias("capital"),
        )
        .withColumn("default_day", F.min("default_day").over(contract_window))
        .where(F.col("default_day").between(first_day.replace(day=1), last_month_end))
        .where(is_open_on(F.col("default_day")))
        .withColumn(
            "stands_for_contract",
            F.row_number().over(contract_window.orderBy("paid_day")) == 1,
        )
    )
    return (
        exposures.groupBy(
            month_start("default_day").alias("default_month"),
            calendar_months_between("paid_day", "default_day").alias("paid_after"),
        )
        .agg(
            F.count_if("stands_for_contract").alias("n"),
            total("capital").alias("capital"),
        )
        .withColumn(
            "months_since", explode_cohort_ages("default_month", last_month_end)
        )
        .groupBy("default_month", "months_since")
        .agg(
            F.sum("n").alias("n_contracts"),
            total("capital").alias("exposure"),
            total("capital", F.col("paid_after") <= F.col("months_since")).alias(
                "recovered"
            ),
        )
        .withColumn("recovery_rate", safe_divide("recovered", "exposure"))
    )


def early_settlements(
    instalments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return contracts whose principal was fully repaid before the month of maturity."""
    contract_window = Window.partitionBy("applyid")
    prepaid_terms = (
        instalments.where(has_type(rules.capital))
        .groupBy("applyid", "seqno", "due_day")
        .agg(
            F.bool_and(is_paid()).alias("settled"),
            F.max("paid_day").alias("settled_day"),
            total("amount").alias("amount"),
        )
        .withColumn("settled", F.bool_and("settled").over(contract_window))
        .withColumn("settled_day", F.max("settled_day").over(contract_window))
        .where(
            F.col("settled") & (calendar_months_between("due_day", "settled_day") > 0)
        )
    )
    return prepaid_terms.groupBy("applyid", "settled_day").agg(
        F.max("due_day").alias("maturity_day"),
        calendar_months_between(F.max("due_day"), "settled_day").alias("months_early"),
        F.count_distinct("seqno").alias("n_terms"),
        total("amount").alias("prepaid_principal"),
    )


def _aggregate_by_term(instalments: DataFrame) -> DataFrame:
    """Return each term's earliest due date and, if it is fully paid, its latest payment date."""
    return instalments.groupBy("applyid", "seqno").agg(
        F.min("due_day").alias("due_day"),
        F.when(F.bool_and(is_paid()), F.max("paid_day")).alias("paid_day"),
    )
