"""Payoff quotes for open contracts as of the run date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.charges import has_type, is_released_penalty, is_unpaid
from duebook.functions.money import (
    TOTAL_TYPE,
    coalesce_zero,
    add_amounts,
    to_cents,
    total,
    sum_cents,
)
from duebook.plans.snapshot.scope import get_open_contract_ids
from duebook.rules import DEFAULT_RULES, Rules


def payoff_quotes(
    contracts: DataFrame,
    charges: DataFrame,
    run_day: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each open contract's payoff amount on the run date, or 0 if it has no charges.

    The payoff is the sum of all unpaid non-interest charges, due or not, excluding waived or
    cancelled penalties; unpaid interest already due; and the next interest charge, prorated by days
    since the last due date and truncated to cents. The remaining future interest is `interest_saved`.
    """
    fee_types = rules.legal_fee + rules.collection_fee
    is_known_type = F.coalesce(
        has_type(rules.instalment + rules.penalty + fee_types), F.lit(False)
    )
    due_day = F.col("due_day")
    is_interest = has_type(rules.interest)
    is_future = F.coalesce(due_day > run_day, F.lit(False))
    payoff_filters = {
        "principal": has_type(rules.capital),
        "interest_due": is_interest & ~is_future,
        "penalties": has_type(rules.penalty) & ~is_released_penalty(rules),
        "fees": has_type(fee_types),
        "other_charges": ~is_known_type,
    }
    sum_filters = payoff_filters | {"interest_ahead": is_interest & is_future}
    contract_totals = (
        charges.withColumn("cents", F.when(is_unpaid(), to_cents("amount")))
        .groupBy("applyid", F.when(is_interest & is_future, due_day).alias("next_due"))
        .agg(
            *[
                sum_cents(F.when(condition, F.col("cents"))).alias(name)
                for name, condition in sum_filters.items()
            ],
            F.max(F.when(is_interest & ~is_future, due_day)).alias("last_due"),
        )
        .groupBy("applyid")
        .agg(
            *[total(name).alias(name) for name in sum_filters],
            F.min("next_due").alias("next_due"),
            F.min_by("interest_ahead", "next_due").alias("next_interest"),
            F.coalesce(F.max("last_due"), F.add_months(F.min("next_due"), -1)).alias(
                "last_due"
            ),
        )
    )
    day_count_columns = {
        "days_earned": F.greatest(F.datediff(F.lit(run_day), "last_due"), F.lit(0)),
        "days_in_period": F.datediff("next_due", "last_due"),
    }
    accrued_interest = F.expr(
        "next_interest * 100 * days_earned div days_in_period * 0.01"
    )
    return (
        get_open_contract_ids(contracts, run_day)
        .join(contract_totals, "applyid", "left")
        .withColumns(day_count_columns)
        .withColumn(
            "interest_accrued", coalesce_zero(accrued_interest).cast(TOTAL_TYPE)
        )
        .select(
            "applyid",
            *[coalesce_zero(name).alias(name) for name in payoff_filters],
            "interest_accrued",
            add_amounts(*payoff_filters, "interest_accrued").alias("payoff"),
            add_amounts("interest_ahead", -F.col("interest_accrued")).alias(
                "interest_saved"
            ),
        )
    )
