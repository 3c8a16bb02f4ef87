"""In-house measure definitions shared by the full snapshot and its components.

In every monetary measure, a charge that does not match the condition contributes 0 and null amounts
are ignored. A measure is therefore null only when every charge matches and has a null amount.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.charges import (
    has_type,
    is_owed_penalty,
    is_paid,
    is_unpaid,
    is_upcoming,
    is_waiver,
)
from duebook.functions.money import final_sums, split_cents, partial_sums, to_cents
from duebook.rules import Rules

BALANCES = (
    "remainseed",
    "remaininterest",
    "remainremain",
    "realreceiverefundamount",
    "remainamount",
    "legalfee",
    "collectfee",
)
RECEIVABLES = ("receiverefundamount", "overduefine")
ARREARS = ("dueseed", "dueinterest", "dueremain")

# Aggregate function for each column that determines whether and since when a term is overdue.
TERM_AGGREGATORS = {
    "first_due": F.min,
    "waived": F.bool_or,
    "last_past_due": F.max,
    "lowest_flag": F.min,
}


def with_cents(charges: DataFrame) -> DataFrame:
    """Drop charges with a null `applyid` and add the `cents` column that the measures sum."""
    return charges.where(F.isnotnull("applyid")).withColumn("cents", to_cents("amount"))


def balance_cents(run_day: date, rules: Rules) -> dict[str, Column]:
    """Return a charge's contribution to each of BALANCES. Only `remainamount` excludes arrears."""
    unpaid = is_unpaid()
    return _cents_if(
        {
            "remainseed": unpaid & has_type(rules.principal),
            "remaininterest": unpaid & has_type(rules.interest),
            "remainremain": unpaid & has_type(rules.balloon),
            "realreceiverefundamount": is_paid() & has_type(rules.monthly),
            "remainamount": unpaid & has_type(rules.instalment) & is_upcoming(run_day),
            "legalfee": unpaid & has_type(rules.legal_fee),
            "collectfee": unpaid & has_type(rules.collection_fee),
        }
    )


def receivable_cents(rules: Rules) -> dict[str, Column]:
    """Return a matured charge's contribution to each of RECEIVABLES."""
    return _cents_if(
        {
            "receiverefundamount": has_type(rules.monthly),
            "overduefine": is_owed_penalty(rules),
        }
    )


def arrears_cents(rules: Rules) -> dict[str, Column]:
    """Return an overdue charge's contribution to each of ARREARS."""
    return _cents_if(
        {
            "dueseed": has_type(rules.principal),
            "dueinterest": has_type(rules.interest),
            "dueremain": has_type(rules.balloon),
        }
    )


def count_unpaid(paytypes: tuple[int, ...]) -> Column:
    """Return an aggregate expression that counts unpaid charges of the given types."""
    return F.count_if(is_unpaid() & has_type(paytypes))


def remaining_repayments(n_principal: Column, n_balloon: Column) -> Column:
    """Return the unpaid principal count, or the unpaid balloon count once all principal is paid."""
    return (
        F.when(n_principal > 0, n_principal).otherwise(n_balloon).alias("remaincount")
    )


def affects_arrears(run_day: date, rules: Rules) -> Column:
    """Return whether a charge can affect its term's overdue status or overdue start date."""
    return ~is_upcoming(run_day) | is_waiver(rules)


def arrears_contributions(past_due: Column, rules: Rules) -> dict[str, Column]:
    """Return a charge's arrears inputs: the TERM_AGGREGATORS columns and split ARREARS amounts."""
    amounts = {
        name: F.when(past_due, cents) for name, cents in arrears_cents(rules).items()
    }
    return {
        "first_due": F.col("due_day"),
        "waived": is_waiver(rules),
        "last_past_due": F.when(past_due, F.col("due_day")),
        "lowest_flag": F.when(past_due, F.col("resultflg")),
        **split_cents(amounts),
    }


def term_arrears_aggregates() -> list[Column]:
    """Return expressions that aggregate `arrears_contributions` per term, keeping column names."""
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in TERM_AGGREGATORS.items()
    ]
    return [*agg_exprs, *partial_sums(*ARREARS)]


def mark_overdue(terms: DataFrame) -> DataFrame:
    """Add an `overdue` flag to terms aggregated with `term_arrears_aggregates`."""
    return terms.withColumn("overdue", F.isnotnull("last_past_due") & ~F.col("waived"))


def contract_arrears_aggregates(run_day: Column, rules: Rules) -> list[Column]:
    """Return expressions that aggregate `mark_overdue` output into a contract's overdue measures.

    Days past due are counted from the earliest due date of any charge, paid or unpaid, in the
    lowest-numbered overdue term.
    """
    overdue = F.col("overdue")
    overdue_term = F.when(overdue, F.col("seqno"))
    lowest_flag = F.min(F.when(overdue, F.col("lowest_flag")))
    overdue_since = F.min_by("first_due", overdue_term)
    return [
        F.count(overdue_term).alias("dueterms"),
        *final_sums(*ARREARS, where="overdue"),
        F.min(overdue_term).alias("dueseqno"),
        F.max(F.when(overdue, F.col("last_past_due"))).alias("maxduedate"),
        lowest_flag.eqNullSafe(rules.chuck_flag).cast("int").alias("chuckflg"),
        overdue_since.alias("duedate"),
        F.datediff(run_day, overdue_since).alias("overduedays"),
    ]


def _cents_if(conditions: Mapping[str, Column]) -> dict[str, Column]:
    cents = F.col("cents")
    return {
        name: F.when(condition, cents).otherwise(0)
        for name, condition in conditions.items()
    }
