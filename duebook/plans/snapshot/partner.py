"""Build the partner branch of the snapshot from the partner bank's headers and term balances."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import (
    TOTAL_TYPE,
    final_sums,
    split_column_names,
    coalesce_zero,
    split_cents,
    partial_sums,
    to_cents,
    zero_total,
)
from duebook.operators.skew import lookup_join, get_shuffle_partitions
from duebook.operators.tasks import (
    repartition_skewed,
    repartition_if_large,
    estimate_task_count,
)
from duebook.plans.snapshot.layout import SNAPSHOT
from duebook.plans.snapshot.scope import ExcludedCodes, exclude_contracts
from duebook.rules import DEFAULT_RULES, Rules

_BALANCES = (
    "termnomprin",
    "termnomint",
    "termovdprin",
    "termovdint",
    "paidprinbal",
    "paidintbal",
)

# Amounts that apply on every run day, only to upcoming terms, and only to matured terms.
_DATE_INDEPENDENT_MEASURES = ("remainseed", "remaininterest")
_UPCOMING_MEASURES = ("remainamount",)
_MATURED_MEASURES = ("receiverefundamount", "realreceiverefundamount")

# Aggregate function for combining each non-monetary measure across terms.
_MEASURE_AGGREGATORS = {
    "dueterms": F.sum,
    "remaincount": F.sum,
    "leasehold": F.sum,
    "duedate": F.min,
    "dueseqno": F.min,
    "maxduedate": F.max,
}


def partner_snapshot(
    partner_plan: DataFrame,
    partner_terms: DataFrame,
    run_day: date,
    rules: Rules = DEFAULT_RULES,
    excluded_codes: ExcludedCodes = (),
) -> DataFrame:
    """Compute all measures for partner contracts with terms and a header, including settled ones.

    The contract register is not used. Duplicate headers produce duplicate rows.
    """
    rollup = exclude_contracts(
        partner_rollup(partner_terms, run_day, rules), excluded_codes
    )
    return align_partner(match_partner_plan(rollup, partner_arrears(partner_plan)))


def partner_rollup(
    partner_terms: DataFrame, run_day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the term-derived measures by contract id and code.

    Term counts are based on status, but overdue dates are based on overdue amounts regardless of
    status or due date, so `overduedays` can be 0 or negative. In sums, a term that does not match
    the measure's condition contributes 0, and a matching term with a null balance is ignored.
    """
    if estimate_task_count(partner_terms) > get_shuffle_partitions(partner_terms):
        return partner_rollup_for_days(partner_terms, [run_day], rules).drop("run_day")
    return _aggregate_contributions(
        _compute_term_contributions(partner_terms, rules), F.lit(run_day)
    )


def partner_rollup_for_days(
    partner_terms: DataFrame, run_days: Sequence[date], rules: Rules
) -> DataFrame:
    """Compute `partner_rollup` for each `run_day`.

    Terms due before or after the run day range are pre-aggregated before being exploded by day.
    Input too large for the session's shuffle partitions is first repartitioned into more tasks,
    preserving how each contract's terms are spread across partitions until pre-aggregation.
    """
    keys = ["applyid", "applycd"]
    n_tasks = estimate_task_count(partner_terms)
    if n_tasks > get_shuffle_partitions(partner_terms):
        partner_terms = repartition_skewed(partner_terms, n_tasks, keys, ["termno"])
        keys.append("_origin")
    due_day = F.col("termenddate")
    first_day = min(run_days)
    last_day = max(run_days)
    clamped_due_day = F.when(due_day < first_day, first_day - timedelta(days=1)).when(
        due_day > last_day, last_day
    )
    partials = (
        _compute_term_contributions(partner_terms, rules)
        .groupBy(*keys, clamped_due_day.otherwise(due_day).alias("termenddate"))
        .agg(
            *partial_sums(
                *_DATE_INDEPENDENT_MEASURES, *_UPCOMING_MEASURES, *_MATURED_MEASURES
            ),
            *_merged(*_MEASURE_AGGREGATORS),
        )
        .drop("_origin")
    )
    by_contract = repartition_if_large(partials, "applyid", "applycd")
    per_day = by_contract.withColumn("run_day", F.explode(F.lit(list(run_days))))
    return _aggregate_contributions(per_day, F.col("run_day"), by=["run_day"])


def partner_arrears(partner_plan: DataFrame) -> DataFrame:
    """Select the header-derived measures. Partner loans have no balloon payment."""
    return partner_plan.select(
        "applyid",
        (F.col("ovdprinpenint") + F.col("ovdintpenint"))
        .cast(TOTAL_TYPE)
        .alias("overduefine"),
        F.col("ovdprin").cast(TOTAL_TYPE).alias("dueseed"),
        F.col("ovdint").cast(TOTAL_TYPE).alias("dueinterest"),
        zero_total().alias("remainremain"),
        zero_total().alias("dueremain"),
    )


def match_partner_plan(rollup: DataFrame, arrears: DataFrame) -> DataFrame:
    """Inner join term measures to header measures, dropping contracts that lack either."""
    return lookup_join(arrears, rollup, ["applyid"], "inner", wide=True)


def align_partner(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform partner rows to the snapshot schema, with the `keep` columns first.

    The bank reports no fees, debit results or payment times.
    """
    return df.withColumns(
        {
            "legalfee": zero_total(),
            "collectfee": zero_total(),
            "chuckflg": F.lit(0),
            "recentdeducttime": F.lit(None).cast("timestamp_ntz"),
            "overduefine": coalesce_zero("overduefine"),
            "receiverefundamount": coalesce_zero("receiverefundamount"),
        }
    ).select(*keep, *SNAPSHOT.names)


def _compute_term_contributions(partner_terms: DataFrame, rules: Rules) -> DataFrame:
    """Compute each term's contribution to each measure, before run day conditions are applied."""
    (
        principal,
        interest,
        overdue_principal,
        overdue_interest,
        paid_principal,
        paid_interest,
    ) = map(F.col, _BALANCES)
    current_amount = principal + interest
    overdue_amount = overdue_principal + overdue_interest
    paid_amount = paid_principal + paid_interest
    settled = F.col("status") == rules.settled_status
    amounts = {
        "remainseed": F.when(~settled, principal + overdue_principal).otherwise(0),
        "remaininterest": F.when(~settled, interest + overdue_interest).otherwise(0),
        "remainamount": current_amount + overdue_amount,
        "receiverefundamount": current_amount + paid_amount,
        "realreceiverefundamount": paid_amount,
    }
    non_monetary_cols = {
        "dueterms": F.when(F.col("status") == rules.overdue_status, 1).otherwise(0),
        "remaincount": F.when(~settled, 1).otherwise(0),
        "leasehold": F.when(settled, 1).otherwise(0),
        "duedate": F.when(overdue_amount > 0, F.col("termenddate")),
        "dueseqno": F.when(overdue_amount > 0, F.col("termno")),
        "maxduedate": F.when(overdue_amount > 0, F.col("termenddate")),
    }
    terms_in_cents = partner_terms.withColumns(
        {name: to_cents(name) for name in _BALANCES}
    )
    return terms_in_cents.withColumns(split_cents(amounts) | non_monetary_cols)


def _aggregate_contributions(
    contributions: DataFrame, run_day: Column, by: Sequence[str] = ()
) -> DataFrame:
    matured = F.col("termenddate") < run_day
    run_day_amounts = {
        split_col: F.when(condition, F.col(split_col)).otherwise(0)
        for names, condition in (
            (_UPCOMING_MEASURES, ~matured),
            (_MATURED_MEASURES, matured),
        )
        for split_col in split_column_names(*names)
    }
    return (
        contributions.withColumns(run_day_amounts)
        .groupBy("applyid", "applycd", *by)
        .agg(
            *_merged("dueterms", "remaincount"),
            *final_sums(*_DATE_INDEPENDENT_MEASURES),
            *_merged("leasehold"),
            *final_sums(*_UPCOMING_MEASURES, *_MATURED_MEASURES),
            *_merged("duedate", "dueseqno", "maxduedate"),
            F.datediff(run_day, F.min("duedate")).alias("overduedays"),
        )
    )


def _merged(*names: str) -> list[Column]:
    return [_MEASURE_AGGREGATORS[name](name).alias(name) for name in names]
