"""Compute snapshots for multiple run days in a single pass over the ledger.

Over time, a charge stops being upcoming once and matures once. The ledger is therefore
pre-aggregated into a few rows per contract, grouped by those transition dates. Only these partial
aggregates are exploded by run day, after the last large shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.charges import is_billed, is_matured, is_upcoming
from duebook.functions.money import split_column_names, partial_sums
from duebook.operators.tasks import estimate_task_count
from duebook.plans.snapshot import inhouse, partner
from duebook.plans.snapshot.layout import DATED_SNAPSHOT
from duebook.plans.snapshot.measures import (
    BALANCES,
    RECEIVABLES,
    term_arrears_aggregates,
)
from duebook.plans.snapshot.scope import (
    ExcludedCodes,
    get_in_scope_contracts,
    exclude_contracts,
)
from duebook.rules import DEFAULT_RULES, Rules


def snapshots_for_days(
    contracts: DataFrame,
    charges: DataFrame,
    partner_plan: DataFrame,
    partner_terms: DataFrame,
    run_days: Sequence[date],
    rules: Rules = DEFAULT_RULES,
    excluded_codes: ExcludedCodes = (),
) -> DataFrame:
    """Return the `delinquency_snapshot` rows for each run day, with a `run_day` column."""
    days = sorted(set(run_days))
    in_scope = get_in_scope_contracts(contracts, days, rules, excluded_codes)
    days_in_scope = in_scope.groupBy("applyid").agg(F.collect_set("dt").alias("days"))
    partials = _merge_partial_aggregates(
        _build_partial_term_aggregates(charges, days, rules)
    ).join(days_in_scope, "applyid")
    ledger_measures = inhouse.aggregate_terms(
        _expand_by_run_day(partials), F.col("run_day"), rules, by=["run_day"]
    )
    inhouse_rows = inhouse.with_ledger_measures(
        in_scope.withColumnRenamed("dt", "run_day"),
        ledger_measures,
        ["applyid", "run_day"],
    )

    rollup = partner.partner_rollup_for_days(partner_terms, days, rules)
    partner_rows = partner.match_partner_plan(
        exclude_contracts(rollup, excluded_codes), partner.partner_arrears(partner_plan)
    )
    return (
        inhouse.inhouse_defaults(inhouse_rows)
        .select(DATED_SNAPSHOT.names)
        .unionByName(partner.align_partner(partner_rows, keep=["run_day"]))
    )


def _build_partial_term_aggregates(
    charges: DataFrame, days: list[date], rules: Rules
) -> DataFrame:
    """Pre-aggregate each term by `upcoming_until` and `matured_from`, partitioned by contract."""
    first_day, last_day = days[0], days[-1]
    # Clamp dates and months to the run day range; values outside it give the same result.
    transition_cols = {
        "upcoming_until": F.when(
            is_upcoming(first_day), F.least("due_day", F.lit(last_day))
        ),
        "billed_in": F.when(
            is_matured(last_day), F.greatest("repaymonth", F.lit(f"{first_day:%Y%m}"))
        ),
    }
    with_transitions = charges.withColumns(transition_cols)
    n_tasks = estimate_task_count(charges)
    partials = inhouse.aggregate_charges(
        with_transitions,
        first_day,
        last_day,
        rules,
        by=list(transition_cols),
        n_tasks=n_tasks,
    )
    partials = (
        partials.repartition(n_tasks, "applyid")
        if n_tasks > 1
        else partials.repartition("applyid")
    )

    months = sorted({day.replace(day=1) for day in days})
    billed_from = F.coalesce(
        *[F.when(is_billed(m, "billed_in"), F.lit(m)) for m in months]
    )
    matured_from = F.greatest(F.date_add("upcoming_until", 1), billed_from)
    return partials.withColumn(
        "matured_from", F.when(F.isnotnull("billed_in"), matured_from)
    )


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates across terms where the term number is no longer needed.

    Term-level values are propagated to all of a term's rows, but only the first row to become
    overdue counts the term, to avoid double counting.
    """
    overdue_first_window = Window.partitionBy("applyid", "seqno").orderBy(
        "never_late", "matured_from"
    )
    term_window = overdue_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_row = F.row_number().over(overdue_first_window) == 1
    overdue = ~F.col("never_late") & ~F.bool_or("waived").over(term_window)
    term_cols = {
        "first_due": F.min("first_due").over(term_window),
        "n_repaid": F.when(is_first_row, F.max("n_repaid").over(term_window)),
        "last_past_due": F.when(overdue, F.col("last_past_due")),
        "seqno": F.when(is_first_row & overdue, F.col("seqno")),
    }
    return (
        partials.withColumn("never_late", F.isnull("last_past_due"))
        .withColumns(term_cols)
        .groupBy(
            "applyid",
            "seqno",
            F.isnull("last_past_due"),
            "upcoming_until",
            "matured_from",
        )
        .agg(
            *partial_sums(*BALANCES, *RECEIVABLES),
            *term_arrears_aggregates(),
            *[
                F.sum(name).alias(name)
                for name in ("n_principal", "n_balloon", "n_repaid")
            ],
            F.max("last_paid").alias("last_paid"),
        )
    )


def _expand_by_run_day(partials: DataFrame) -> DataFrame:
    """Explode `days` into `run_day` rows that sum to that day's `aggregate_charges` result."""
    upcoming = F.col("run_day") <= F.col("upcoming_until")
    matured = F.col("run_day") >= F.col("matured_from")
    upcoming_cols = split_column_names("remainamount")
    matured_cols = ["last_past_due", *split_column_names(*RECEIVABLES)]
    return partials.withColumn("run_day", F.explode("days")).withColumns(
        {name: F.when(upcoming, F.col(name)).otherwise(0) for name in upcoming_cols}
        | {name: F.when(matured, F.col(name)) for name in matured_cols}
    )
