"""Accounting queries that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from duebook.book import Book
from duebook.plans.accounting import journal, losses, movements, payoff, yields
from duebook.plans.snapshot.combined import combine_portfolios
from duebook.settings import PINNED_SETTINGS, Settings


def running_balance(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the ledger as journal entries, with each contract's running balance."""
    book = Book(spark, data_dir, settings)
    return journal.running_balance(book.charges_with_ids, settings.run_day)


def oldest_first_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Reallocate each contract's payments to its oldest instalments first (FIFO)."""
    return journal.oldest_first_allocation(Book(spark, data_dir, settings).instalments)


def monetary_unit_sample(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Draw an audit sample of unpaid charges, weighted by amount."""
    return journal.monetary_unit_sample(
        Book(spark, data_dir, settings).charges_with_ids
    )


def principal_roll_forward(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the monthly roll-forward of outstanding principal."""
    book = Book(spark, data_dir, settings)
    return movements.principal_roll_forward(
        book.instalments,
        settings.history_start,
        settings.last_month_end(),
        settings.rules,
    )


def interest_accrual(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute accrued and billed interest per calendar month."""
    return movements.interest_accrual(
        Book(spark, data_dir, settings).instalments, settings.rules
    )


def receipts_by_owning_funder(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Aggregate monthly payments by the funder that owned the contract on the payment date."""
    book = Book(spark, data_dir, settings)
    return movements.receipts_by_owning_funder(
        book.charges, book.contracts, settings.rules
    )


def payoff_quotes(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the payoff amount of each open in-house contract on the run date."""
    book = Book(spark, data_dir, settings)
    return payoff.payoff_quotes(
        book.contracts, book.all_charges, settings.run_day, settings.rules
    )


def write_offs(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute debt unpaid at contract closure, and later recoveries, for both portfolios."""
    book = Book(spark, data_dir, settings)
    charges = combine_portfolios(book.charges, book.partner_charges, with_branch=True)
    return losses.write_offs(book.contracts, charges, settings.run_day, settings.rules)


def contract_yield(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the monthly interest rate implied by each contract's repayment schedule."""
    return yields.contract_yield(
        Book(spark, data_dir, settings).charges, settings.rules
    )
