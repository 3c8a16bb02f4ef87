"""Filters that determine which contracts are in scope for a snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import coalesce_zero
from duebook.operators.skew import broadcast_if_tiny, lookup_join
from duebook.rules import DEFAULT_RULES, Rules

# Contract codes to exclude: a DataFrame with an `applycd` column, or a plain list.
ExcludedCodes = DataFrame | Sequence[str]


def filter_open_contracts(contracts: DataFrame, *run_days: date) -> DataFrame:
    """Return contract register rows for the given days that have no close date."""
    return contracts.where(F.col("dt").isin(*run_days) & F.isnull("closedate"))


def get_open_contract_ids(contracts: DataFrame, run_day: date) -> DataFrame:
    """Return the distinct ids of contracts open on the run day, regardless of funder or code."""
    return (
        filter_open_contracts(contracts, run_day).select("applyid").dropna().distinct()
    )


def filter_by_funders(contracts: DataFrame, funders: Sequence[int]) -> DataFrame:
    """Return contracts that belong to the given funders."""
    return contracts.where(F.col("fininstid").isin(list(funders)))


def exclude_contracts(df: DataFrame, excluded_codes: ExcludedCodes) -> DataFrame:
    """Drop rows whose contract code is null or exactly matches an excluded code."""
    with_code = df.where(F.isnotnull("applycd"))
    if isinstance(excluded_codes, DataFrame):
        filtered = with_code.join(
            broadcast_if_tiny(excluded_codes), "applycd", "left_anti"
        )
        return filtered.select(df.columns)
    return with_code.where(~F.col("applycd").isin(list(excluded_codes)))


def get_in_scope_contracts(
    contracts: DataFrame,
    run_days: Sequence[date],
    rules: Rules,
    excluded_codes: ExcludedCodes,
) -> DataFrame:
    """Return the distinct (`dt`, `applyid`, `applycd`) keys in scope for the in-house snapshot."""
    funder_contracts = filter_by_funders(
        filter_open_contracts(contracts, *run_days), rules.funders
    )
    return exclude_contracts(
        funder_contracts.select("dt", "applyid", "applycd").distinct(), excluded_codes
    )


def contract_scope(
    contracts: DataFrame,
    charges: DataFrame,
    run_day: date,
    rules: Rules = DEFAULT_RULES,
    excluded_codes: ExcludedCodes = (),
) -> DataFrame:
    """Label every id and code ever registered with its first exclusion reason, or `in_scope`."""
    is_present = F.col("dt") == run_day
    is_open = is_present & F.isnull("closedate")
    is_open_for_funders = is_open & F.col("fininstid").isin(list(rules.funders))
    contract_statuses = contracts.groupBy("applyid", "applycd").agg(
        F.when(F.count_if(is_present) == 0, "absent")
        .when(F.count_if(is_open) == 0, "closed")
        .when(F.count_if(is_open_for_funders) == 0, "other_funder")
        .when(F.isnull("applycd"), "no_code")
        .alias("obstacle"),
        F.max("dt").alias("last_seen"),
    )
    charge_counts = charges.groupBy("applyid").agg(F.count("*").alias("n_charges"))
    scope_status = F.coalesce(
        "obstacle", F.when(F.col("listed"), "excluded"), F.lit("in_scope")
    )
    flagged = _flag_excluded_codes(contract_statuses, excluded_codes)
    return lookup_join(
        flagged, charge_counts, ["applyid"], "left", spread_by=["applycd"]
    ).select(
        "applyid",
        "applycd",
        scope_status.alias("verdict"),
        "last_seen",
        coalesce_zero("n_charges").alias("n_charges"),
    )


def _flag_excluded_codes(df: DataFrame, excluded_codes: ExcludedCodes) -> DataFrame:
    if isinstance(excluded_codes, DataFrame):
        exclusions = excluded_codes.select(
            "applycd", F.lit(True).alias("listed")
        ).distinct()
        return df.join(broadcast_if_tiny(exclusions), "applycd", "left")
    return df.withColumn("listed", F.col("applycd").isin(list(excluded_codes)))
