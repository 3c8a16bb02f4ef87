"""Combine the in-house and partner portfolios into one snapshot."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.book import Book
from duebook.plans.snapshot.inhouse import inhouse_snapshot
from duebook.plans.snapshot.layout import INHOUSE, PARTNER
from duebook.plans.snapshot.partner import match_partner_plan, partner_snapshot
from duebook.plans.snapshot.scope import (
    ExcludedCodes,
    get_in_scope_contracts,
    exclude_contracts,
)
from duebook.rules import DEFAULT_RULES, Rules


def delinquency_snapshot(
    contracts: DataFrame,
    charges: DataFrame,
    partner_plan: DataFrame,
    partner_terms: DataFrame,
    run_day: date,
    rules: Rules = DEFAULT_RULES,
    excluded_codes: ExcludedCodes = (),
    with_branch: bool = False,
) -> DataFrame:
    """Compute all measures for every in-house and partner contract on the run day."""
    return combine_portfolios(
        inhouse_snapshot(contracts, charges, run_day, rules, excluded_codes),
        partner_snapshot(partner_plan, partner_terms, run_day, rules, excluded_codes),
        with_branch,
    )


def build_book_snapshot(
    book: Book, run_day: date | None = None, with_branch: bool = False
) -> DataFrame:
    """Build the snapshot for `book`, defaulting to the run day in its settings."""
    return delinquency_snapshot(
        book.contracts,
        book.charges,
        book.partner_plan,
        book.partner_terms,
        run_day or book.settings.run_day,
        book.settings.rules,
        book.excluded_codes,
        with_branch,
    )


def get_snapshot_keys(book: Book, register_day: date | None = None) -> DataFrame:
    """Return the `applyid`, `applycd` and `branch` of each row in the snapshot for `book`.

    The keys do not depend on the ledger, so it is not read. `register_day` defaults to the run day.
    """
    day = register_day or book.settings.run_day
    excluded = book.excluded_codes
    inhouse = get_in_scope_contracts(
        book.contracts, [day], book.settings.rules, excluded
    ).drop("dt")
    partner_keys = exclude_contracts(
        book.partner_terms.select("applyid", "applycd").distinct(), excluded
    )
    partner = match_partner_plan(partner_keys, book.partner_plan.select("applyid"))
    return combine_portfolios(inhouse, partner, with_branch=True)


def combine_portfolios(
    inhouse: DataFrame, partner: DataFrame, with_branch: bool = False
) -> DataFrame:
    """Union both portfolios, optionally adding `branch`. IDs in both are not deduplicated."""
    if with_branch:
        inhouse = inhouse.withColumn("branch", F.lit(INHOUSE))
        partner = partner.withColumn("branch", F.lit(PARTNER))
    return inhouse.unionByName(partner)


def snapshot_key_violations(snapshot: DataFrame) -> DataFrame:
    """Return null or duplicate IDs with row counts per portfolio. Requires a `branch` column."""
    return (
        snapshot.groupBy("applyid")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("branch") == INHOUSE).alias("n_inhouse"),
            F.count_if(F.col("branch") == PARTNER).alias("n_partner"),
            F.count_distinct("applycd").alias("n_codes"),
        )
        .where(F.isnull("applyid") | (F.col("n_rows") > 1))
    )
