"""Write-offs and recoveries of debt that was still unpaid when its contract was closed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.charges import has_type, is_open_on
from duebook.functions.money import add_amounts, to_cents, total, sum_cents
from duebook.rules import DEFAULT_RULES, Rules


def write_offs(
    contracts: DataFrame,
    charges: DataFrame,
    run_day: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return written-off and recovered amounts per `branch` of `charges` and closed contract.

    A contract is closed if all its register rows for the run day have a close date. Its positive
    instalments that were open on the close day are written off, and those paid by the run day
    count as recovered. Charges are pre-aggregated per payment day, so even the largest contract
    contributes only a few rows to the join.
    """
    closed_contracts = (
        contracts.where(F.col("dt") == run_day)
        .groupBy("applyid")
        .agg(
            F.min("fininstid").alias("fininstid"),
            F.max("closedate").alias("close_day"),
            F.bool_and(F.isnotnull("closedate")).alias("is_closed"),
        )
        .where("is_closed")
    )
    components = {"principal": rules.capital, "interest": rules.interest}
    component_sums = [
        sum_cents(F.when(has_type(paytypes), to_cents("amount"))).alias(name)
        for name, paytypes in components.items()
    ]
    days_overdue = F.datediff("close_day", F.min("due_day"))
    return (
        charges.where(has_type(rules.instalment) & (F.col("amount") > 0))
        .groupBy("branch", "applyid", "paid_day")
        .agg(F.min("due_day").alias("due_day"), *component_sums)
        .join(closed_contracts, "applyid")
        .where(is_open_on(F.col("close_day")))
        .groupBy("branch", "applyid", "fininstid", "close_day")
        .agg(
            F.when(days_overdue < 0, 0).otherwise(days_overdue).alias("overduedays"),
            *[total(name).alias(name) for name in components],
            total(add_amounts(*components), F.col("paid_day") <= run_day).alias(
                "recovered"
            ),
        )
        .withColumn("net_loss", add_amounts(*components, -F.col("recovered")))
    )
