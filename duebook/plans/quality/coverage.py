"""Consistency and completeness checks across the source tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.money import TOTAL_TYPE, coalesce_zero, total
from duebook.operators.skew import lookup_join


def source_coverage(
    contracts: DataFrame,
    charges: DataFrame,
    partner_plan: DataFrame,
    partner_terms: DataFrame,
    run_day: date,
) -> DataFrame:
    """Find source mismatches that would drop, zero out or duplicate a contract in the snapshot.

    Returns one row per contract and `finding`. One aggregation over all four tables avoids joins.
    """
    current_contracts = contracts.where(F.col("dt") == run_day)
    sources = [
        (
            current_contracts,
            F.when(F.isnull("closedate"), "n_open").otherwise("n_closed"),
        ),
        (charges, F.lit("n_charges")),
        (partner_terms, F.lit("n_terms")),
        (partner_plan, F.lit("n_headers")),
    ]
    tagged_ids = [
        table.select("applyid", origin.alias("origin")) for table, origin in sources
    ]
    count_cols = ("n_open", "n_closed", "n_charges", "n_terms", "n_headers")
    counts = (
        reduce(DataFrame.union, tagged_ids)
        .where(F.isnotnull("applyid"))
        .groupBy("applyid")
        .agg(*[F.count_if(F.col("origin") == name).alias(name) for name in count_cols])
    )

    is_open, is_closed, has_charges, has_terms, has_header = (
        F.col(n) > 0 for n in count_cols
    )
    checks = {
        "no_contract": (has_charges | has_terms) & ~(is_open | is_closed),
        "no_ledger": is_open & ~(has_charges | has_terms),
        "both_ledgers": has_charges & has_terms,
        "no_header": has_terms & ~has_header,
        "no_terms": has_header & ~has_terms,
    }
    findings = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    return counts.select(
        "applyid",
        F.explode(findings).alias("finding"),
        "n_charges",
        "n_terms",
        "n_headers",
    )


def partner_header_reconciliation(
    partner_plan: DataFrame, partner_terms: DataFrame
) -> DataFrame:
    """Return the distinct headers whose overdue amounts differ from their term totals."""
    headers = partner_plan.where(F.isnotnull("applyid")).select(
        "applyid",
        coalesce_zero("ovdprin").alias("header_principal"),
        coalesce_zero("ovdint").alias("header_interest"),
    )
    term_totals = partner_terms.groupBy("applyid").agg(
        total("termovdprin").alias("terms_principal"),
        total("termovdint").alias("terms_interest"),
    )
    components = ("principal", "interest")
    diffs = {
        f"{name}_gap": F.col(f"header_{name}") - F.col(f"terms_{name}")
        for name in components
    }
    return (
        lookup_join(headers.distinct(), term_totals, ["applyid"], "left")
        .withColumns(
            {f"terms_{name}": coalesce_zero(f"terms_{name}") for name in components}
        )
        .withColumns({name: diff.cast(TOTAL_TYPE) for name, diff in diffs.items()})
        .where((F.col("principal_gap") != 0) | (F.col("interest_gap") != 0))
    )


def snapshot_day_completeness(contracts: DataFrame) -> DataFrame:
    """Count each daily contract snapshot's rows and the IDs added or dropped since the last."""
    has_id = F.isnotnull("applyid")
    last_seen = F.lag("dt").over(Window.partitionBy("applyid").orderBy("dt"))
    counts_by_last_seen = (
        contracts.groupBy("applyid", "dt")
        .count()
        .withColumn("seen_before", last_seen)
        .groupBy("dt", "seen_before")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(has_id, 0).otherwise(F.col("count"))).alias("n_null_ids"),
            F.count("applyid").alias("n_contracts"),
            F.count_if(has_id & (F.col("count") > 1)).alias("n_repeated"),
        )
    )
    count_cols = ("n_rows", "n_null_ids", "n_contracts", "n_repeated")
    daily_counts = counts_by_last_seen.groupBy("dt").agg(
        *[F.sum(name).alias(name) for name in count_cols],
        F.max("seen_before").alias("latest_sighting"),
        F.max_by("n_contracts", "seen_before").alias("n_latest_sighted"),
    )

    # There is now only one row per day, so an unpartitioned window is safe.
    day_window = Window.orderBy("dt")
    previous_day = F.lag("dt").over(day_window)
    n_retained = F.when(
        F.col("latest_sighting") == previous_day, F.col("n_latest_sighted")
    ).when(F.isnotnull(previous_day), 0)
    return daily_counts.select(
        "dt",
        *count_cols,
        F.datediff("dt", previous_day).alias("days_since_previous"),
        (F.col("n_contracts") - n_retained).alias("n_added"),
        (F.lag("n_contracts").over(day_window) - n_retained).alias("n_dropped"),
    )
