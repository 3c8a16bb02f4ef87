"""Components of the in-house snapshot, for callers that need only a subset of its measures.

Combining them with `attach_measures` and `inhouse_defaults` produces the same rows as
`inhouse_snapshot`, which computes them in a single pass over the ledger.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.charges import (
    in_regular_term,
    is_matured,
    is_past_due,
    is_repaid_capital,
    is_waiver,
)
from duebook.functions.money import final_sums, coalesce_zero, split_cents
from duebook.operators.skew import lookup_join
from duebook.plans.snapshot import measures
from duebook.plans.snapshot.inhouse import with_ledger_measures
from duebook.plans.snapshot.layout import SNAPSHOT
from duebook.plans.snapshot.scope import (
    ExcludedCodes,
    get_in_scope_contracts,
    get_open_contract_ids,
)
from duebook.rules import DEFAULT_RULES, Rules

# Narrow columns used to spread a skewed contract's charges across tasks.
_CHARGE_DETAIL_COLUMNS = ("seqno", "paytype", "amount")


def matured_charges(charges: DataFrame, run_day: date) -> DataFrame:
    """Return charges that have fallen due and been billed, whether paid or unpaid."""
    return charges.where(is_matured(run_day))


def past_due_charges(charges: DataFrame, run_day: date) -> DataFrame:
    """Return unpaid matured charges of any type in regular terms, before waivers are applied."""
    return charges.where(is_past_due(run_day))


def repaid_capital_charges(
    charges: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return paid principal and balloon charges."""
    return charges.where(is_repaid_capital(rules))


def contract_charges(contracts: DataFrame, charges: DataFrame) -> DataFrame:
    """Left join `contracts` to `charges`; a row with no charges appears once, with nulls."""
    charge_counts = charges.where(F.isnotnull("applyid")).groupBy("applyid").count()
    matched = lookup_join(
        charges,
        contracts,
        ["applyid"],
        "inner",
        spread_by=_CHARGE_DETAIL_COLUMNS,
        key_counts=charge_counts,
    )
    # Filtering on the count stops it from being pruned, so both joins reuse one aggregation.
    ids_with_charges = charge_counts.where(F.col("count") > 0).select("applyid")
    unmatched = lookup_join(contracts, ids_with_charges, ["applyid"], "left_anti")
    return unmatched.unionByName(matched, allowMissingColumns=True)


def contract_matured_charges(
    contracts: DataFrame, charges: DataFrame, run_day: date
) -> DataFrame:
    """Return the matured charges of contracts open on the run day, regardless of funder."""
    open_ids = get_open_contract_ids(contracts, run_day)
    matured = matured_charges(charges, run_day)
    return lookup_join(
        matured, open_ids, ["applyid"], "left_semi", spread_by=_CHARGE_DETAIL_COLUMNS
    )


def drop_waived_terms(
    selected_charges: DataFrame, charges: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop rows of `selected_charges` whose term has a waived penalty anywhere in `charges`.

    Detecting hot keys would require a third scan. Instead, waivers are deduplicated on the join
    keys plus one extra column. This forces a new shuffle, which lets Spark split skewed partitions.
    """
    join_keys = ["applyid", "seqno"]
    waivers = charges.where(is_waiver(rules)).select(*join_keys, "paytype").distinct()
    return selected_charges.join(waivers, join_keys, "left_anti").select(
        selected_charges.columns
    )


def overdue_charges(
    charges: DataFrame, run_day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the individual charges behind the overdue measures, with their days past due."""
    past_due = past_due_charges(charges, run_day).where(F.isnotnull("applyid"))
    return drop_waived_terms(past_due, charges, rules).select(
        "chargeid",
        "applyid",
        "seqno",
        "paytype",
        "amount",
        "resultflg",
        "due_day",
        F.datediff(F.lit(run_day), "due_day").alias("days_late"),
    )


def contract_balances(
    contracts: DataFrame,
    charges: DataFrame,
    run_day: date,
    rules: Rules = DEFAULT_RULES,
    excluded_codes: ExcludedCodes = (),
) -> DataFrame:
    """Compute outstanding balances and payments received for each in-scope contract."""
    amounts = measures.balance_cents(run_day, rules)
    ledger_measures = (
        measures.with_cents(charges)
        .withColumns(split_cents(amounts))
        .groupBy("applyid")
        .agg(
            *final_sums(*amounts),
            measures.remaining_repayments(
                measures.count_unpaid(rules.principal),
                measures.count_unpaid(rules.balloon),
            ),
            F.max("paid_time").alias("recentdeducttime"),
        )
    )
    in_scope = get_in_scope_contracts(contracts, [run_day], rules, excluded_codes)
    balances = with_ledger_measures(in_scope, ledger_measures, ["applyid"])
    return balances.select(
        [name for name in SNAPSHOT.names if name in balances.columns]
    )


def receivables_to_date(
    contracts: DataFrame,
    charges: DataFrame,
    run_day: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum monthly payments due and penalties owed for each open contract with a matured charge."""
    amounts = measures.receivable_cents(rules)
    receivables = (
        measures.with_cents(matured_charges(charges, run_day))
        .withColumns(split_cents(amounts))
        .groupBy("applyid")
        .agg(*final_sums(*amounts))
    )
    return receivables.join(
        get_open_contract_ids(contracts, run_day), "applyid", "left_semi"
    )


def arrears_summary(
    charges: DataFrame, run_day: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the overdue measures for every contract in the ledger that has an overdue term."""
    return aggregate_arrears(
        with_arrears_contributions(charges, run_day, rules), run_day, rules
    )


def with_arrears_contributions(
    charges: DataFrame, run_day: date, rules: Rules
) -> DataFrame:
    """Filter to charges that affect arrears and add their contribution columns."""
    relevant_charges = charges.where(
        in_regular_term() & measures.affects_arrears(run_day, rules)
    )
    contribution_cols = measures.arrears_contributions(is_past_due(run_day), rules)
    return measures.with_cents(relevant_charges).withColumns(contribution_cols)


def aggregate_arrears(
    contributions: DataFrame, run_day: date, rules: Rules
) -> DataFrame:
    """Aggregate the output of `with_arrears_contributions` into overdue measures per contract."""
    terms = contributions.groupBy("applyid", "seqno").agg(
        *measures.term_arrears_aggregates()
    )
    overdue_terms = measures.mark_overdue(terms).where("overdue")
    return overdue_terms.groupBy("applyid").agg(
        *measures.contract_arrears_aggregates(F.lit(run_day), rules)
    )


def term_due_dates(charges: DataFrame, run_day: date) -> DataFrame:
    """Return each term's earliest due date and the days since then (negative for future terms)."""
    terms = charges.groupBy("applyid", "seqno").agg(F.min("due_day").alias("duedate"))
    return terms.withColumn("overduedays", F.datediff(F.lit(run_day), "duedate"))


def repaid_terms(charges: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the distinct terms with a paid principal or balloon charge, per contract.

    Terms are encoded in 64-bit bitmaps, so only one or two rows per contract are shuffled
    instead of one per term.
    """
    return (
        repaid_capital_charges(charges, rules)
        .groupBy("applyid", F.shiftright("seqno", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, seqno & 63)")).alias("terms"))
        .groupBy("applyid")
        .agg(coalesce_zero(F.sum(F.bit_count("terms"))).alias("leasehold"))
    )


def days_past_due(arrears: DataFrame, term_dates: DataFrame) -> DataFrame:
    """Add the `duedate` and `overduedays` of each contract's first overdue term, `dueseqno`."""
    due_dates = term_dates.withColumnRenamed("seqno", "dueseqno")
    return arrears.join(due_dates, ["applyid", "dueseqno"], "left")


def attach_measures(
    balances: DataFrame, receivables: DataFrame, arrears: DataFrame, repaid: DataFrame
) -> DataFrame:
    """Left join the other measures onto `balances`, leaving nulls where there is no match."""
    for component in (receivables, arrears, repaid):
        balances = balances.join(component, "applyid", "left")
    return balances.select(SNAPSHOT.names)
