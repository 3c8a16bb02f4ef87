"""Entry points for running data quality checks on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from duebook.book import Book
from duebook.plans.quality import charges, coverage, validation
from duebook.settings import PINNED_SETTINGS, Settings


def ledger_validation(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Write clean and quarantined ledger rows separately and return all validation errors."""
    book = Book(spark, data_dir, settings)
    folder = book.output_folder("validated_ledger")
    return validation.explode_validation_errors(
        validation.validate_ledger(book.ledger, book.contracts, folder)
    )


def duplicate_charges(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find charges that were delivered or posted more than once."""
    return charges.duplicate_charges(Book(spark, data_dir, settings).charges_with_ids)


def unusual_charges(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find instalments whose amounts are outliers within their contract."""
    return charges.unusual_charges(
        Book(spark, data_dir, settings).charges_with_ids, settings.rules
    )


def schedule_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find missing terms in the repayment schedules of both portfolios."""
    book = Book(spark, data_dir, settings)
    return charges.schedule_gaps(book.charges, book.partner_terms, settings.rules)


def source_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find contracts that are inconsistent across the source tables."""
    book = Book(spark, data_dir, settings)
    return coverage.source_coverage(
        book.contracts,
        book.charges,
        book.partner_plan,
        book.partner_terms,
        settings.run_day,
    )


def partner_header_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Find partner headers whose overdue amounts differ from their term totals."""
    book = Book(spark, data_dir, settings)
    return coverage.partner_header_reconciliation(book.partner_plan, book.partner_terms)


def snapshot_day_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compare each daily snapshot of the contract register with the previous one."""
    return coverage.snapshot_day_completeness(Book(spark, data_dir, settings).contracts)
