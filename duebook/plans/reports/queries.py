"""Entry points for building reports from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from duebook.book import Book
from duebook.plans.reports import chains, collecting, portfolio
from duebook.plans.snapshot.combined import build_book_snapshot
from duebook.settings import PINNED_SETTINGS, Settings


def aging_buckets(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report balances by portfolio and days past due, with subtotals and a grand total."""
    return portfolio.aging_buckets(
        build_book_snapshot(Book(spark, data_dir, settings), with_branch=True)
    )


def portfolio_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report the share of remaining principal in overdue contracts for each funder."""
    book = Book(spark, data_dir, settings)
    return portfolio.portfolio_at_risk(
        build_book_snapshot(book), book.contracts, settings.run_day
    )


def collection_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the daily collection worklist of the largest arrears in each aging bucket."""
    return portfolio.collection_worklist(
        build_book_snapshot(Book(spark, data_dir, settings))
    )


def exposure_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Rank contracts by remaining principal, with their cumulative share of the portfolio."""
    return portfolio.exposure_concentration(
        build_book_snapshot(Book(spark, data_dir, settings))
    )


def maturity_ladder(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report upcoming principal and interest by month for open contracts in both portfolios."""
    book = Book(spark, data_dir, settings)
    return portfolio.maturity_ladder(
        book.contracts,
        book.charges,
        book.partner_terms,
        settings.run_day,
        settings.rules,
    )


def refinancing_chains(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Group contracts by shared codes so that refinanced debt counts as one exposure."""
    book = Book(spark, data_dir, settings)
    return chains.refinancing_chains(book.contracts, book.charges, settings.rules)


def collection_rates(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report each month's instalment amounts that were paid on time, paid late or unpaid."""
    book = Book(spark, data_dir, settings)
    return collecting.collection_rates(book.instalments, settings.run_day)


def fee_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report collected, released and outstanding penalties and fees by quarter."""
    return collecting.fee_recovery(
        Book(spark, data_dir, settings).charges, settings.rules
    )


def hidden_arrears(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find past-due instalments excluded from arrears by term number, payment holiday or waiver."""
    book = Book(spark, data_dir, settings)
    return collecting.hidden_arrears(book.charges, settings.run_day, settings.rules)


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report median and tail delays for instalments paid late, per month and overall."""
    return collecting.delay_quantiles(Book(spark, data_dir, settings).instalments)


def approx_active_payers(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report daily counts of contracts with a payment in the last 30 and 90 days."""
    book = Book(spark, data_dir, settings)
    return collecting.active_payers(
        book.charges, settings.history_start, settings.run_day
    )
