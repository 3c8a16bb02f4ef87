"""Build the in-house portfolio snapshot in a single pass over the ledger.

Charges are aggregated by term and then by contract before any join. Each input partition is
partially aggregated before it is merged with the others, so a contract with a large share of the
ledger does not cause skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.charges import is_matured, is_past_due, is_repaid_capital
from duebook.functions.money import final_sums, coalesce_zero, split_cents, partial_sums
from duebook.operators.skew import lookup_join
from duebook.operators.tasks import repartition_skewed, estimate_task_count
from duebook.plans.snapshot import measures
from duebook.plans.snapshot.layout import SNAPSHOT
from duebook.plans.snapshot.scope import ExcludedCodes, get_in_scope_contracts
from duebook.rules import DEFAULT_RULES, Rules

# Downstream consumers expect 0 instead of null for these measures. Overdue amounts and dates stay
# null when nothing is overdue.
_ZERO_FILL_COLUMNS = (
    "legalfee",
    "collectfee",
    "overduefine",
    "receiverefundamount",
    "chuckflg",
    "dueterms",
    "leasehold",
)


def inhouse_snapshot(
    contracts: DataFrame,
    charges: DataFrame,
    run_day: date,
    rules: Rules = DEFAULT_RULES,
    excluded_codes: ExcludedCodes = (),
) -> DataFrame:
    """Compute all measures for each (ID, code) pair open on the run day with an in-scope funder.

    The run day selects the contract register snapshot and determines what is due. The ledger is
    not read as of that day: later payments still count as paid.
    """
    ledger_measures = aggregate_terms(
        _build_term_totals(charges, run_day, rules), F.lit(run_day), rules
    )
    in_scope = get_in_scope_contracts(contracts, [run_day], rules, excluded_codes)
    snapshot = inhouse_defaults(
        with_ledger_measures(in_scope, ledger_measures, ["applyid"])
    )
    return snapshot.select(SNAPSHOT.names)


def aggregate_charges(
    charges: DataFrame,
    first_day: date,
    last_day: date,
    rules: Rules,
    by: Sequence[str] = (),
    n_tasks: int = 1,
) -> DataFrame:
    """Aggregate charges to one row per term and `by` group, as input to `aggregate_terms`.

    Upcoming status is evaluated on `first_day` and matured status on `last_day`; for a single run
    day the two are equal. Future charges whose term number is not used by any measure are grouped
    under a null term to avoid shuffling a row for each future term.

    A partition of a large ledger has too many terms for one task's memory. If `n_tasks` > 1, it is
    first repartitioned by contract, and a term gets one row per input partition it appears in.
    """
    if n_tasks > 1:
        charges = repartition_skewed(charges, n_tasks, ["applyid"], ["seqno"])
        by = [*by, "_origin"]
    matured = is_matured(last_day)
    repays_term = is_repaid_capital(rules) & F.isnotnull("seqno")
    needs_term_number = measures.affects_arrears(last_day, rules) | repays_term
    amounts = measures.balance_cents(first_day, rules) | {
        name: F.when(matured, cents)
        for name, cents in measures.receivable_cents(rules).items()
    }
    return (
        measures.with_cents(charges)
        .withColumns(
            split_cents(amounts)
            | measures.arrears_contributions(is_past_due(last_day), rules)
        )
        .groupBy(
            "applyid", F.when(needs_term_number, F.col("seqno")).alias("seqno"), *by
        )
        .agg(
            *partial_sums(*amounts),
            *measures.term_arrears_aggregates(),
            measures.count_unpaid(rules.principal).alias("n_principal"),
            measures.count_unpaid(rules.balloon).alias("n_balloon"),
            F.max("paid_time").alias("last_paid"),
            F.bool_or(repays_term).cast("int").alias("n_repaid"),
        )
        .drop("_origin")
    )


def aggregate_terms(
    terms: DataFrame, run_day: Column, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up the output of `aggregate_charges` to all 21 measures per contract and `by` group."""
    by_contract = measures.mark_overdue(terms).groupBy("applyid", *by)
    return by_contract.agg(
        *final_sums(*measures.BALANCES, *measures.RECEIVABLES),
        *measures.contract_arrears_aggregates(run_day, rules),
        measures.remaining_repayments(F.sum("n_principal"), F.sum("n_balloon")),
        F.max("last_paid").alias("recentdeducttime"),
        F.sum("n_repaid").alias("leasehold"),
    )


def with_ledger_measures(
    contracts: DataFrame, ledger_measures: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ledger measures onto contracts, with zero balances for those without charges.

    Filling every null would be incorrect: a balance whose amounts are all null must stay null.
    """
    no_charges = F.isnull("remaincount")
    joined = lookup_join(
        contracts, ledger_measures, join_keys, "left", spread_by=["applycd"], wide=True
    )
    return joined.withColumns(
        {
            name: F.when(no_charges, 0).otherwise(F.col(name))
            for name in (*measures.BALANCES, "remaincount")
        }
    )


def inhouse_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls in the measures that default to 0."""
    return df.withColumns({name: coalesce_zero(name) for name in _ZERO_FILL_COLUMNS})


def _build_term_totals(charges: DataFrame, run_day: date, rules: Rules) -> DataFrame:
    """Aggregate charges to one row per term for the run day, scaling parallelism to ledger size."""
    n_tasks = estimate_task_count(charges)
    partial_totals = aggregate_charges(
        charges, run_day, run_day, rules, n_tasks=n_tasks
    )
    if n_tasks == 1:
        return partial_totals
    by_term = partial_totals.repartition(n_tasks, "applyid").groupBy("applyid", "seqno")
    return by_term.agg(
        *partial_sums(*measures.BALANCES, *measures.RECEIVABLES),
        *measures.term_arrears_aggregates(),
        *[F.sum(name).alias(name) for name in ("n_principal", "n_balloon")],
        *[F.max(name).alias(name) for name in ("last_paid", "n_repaid")],
    )
