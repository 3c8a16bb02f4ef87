"""Queries that compute the snapshot and its components from a directory of source tables."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from duebook.book import Book
from duebook.plans.snapshot import combined, inhouse, partner, parts, scope
from duebook.settings import PINNED_SETTINGS, Settings

_OTHER_FUNDERS_CONFIG = files("duebook.plans.snapshot") / "other_funders.toml"


def delinquency_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute outstanding, overdue, receivable and received amounts per contract in both books."""
    return combined.build_book_snapshot(Book(spark, data_dir, settings))


def inhouse_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the snapshot of open in-house contracts."""
    book = Book(spark, data_dir, settings)
    return inhouse.inhouse_snapshot(
        book.contracts,
        book.charges,
        settings.run_day,
        settings.rules,
        book.excluded_codes,
    )


def partner_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the snapshot of the partner bank's contracts."""
    book = Book(spark, data_dir, settings)
    return partner.partner_snapshot(
        book.partner_plan,
        book.partner_terms,
        settings.run_day,
        settings.rules,
        book.excluded_codes,
    )


def snapshot_with_custom_rules(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Build the in-house snapshot for another portfolio, using `other_funders.toml` by default."""
    settings = settings or Settings.from_toml(
        _OTHER_FUNDERS_CONFIG.read_text(encoding="utf-8")
    )
    return inhouse_snapshot(spark, data_dir, settings)


def snapshot_from_mixed_ledgers(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build the in-house snapshot from both the current ledger and the legacy text ledger."""
    book = Book(spark, data_dir, settings)
    return inhouse.inhouse_snapshot(
        book.contracts,
        book.all_charges,
        settings.run_day,
        settings.rules,
        book.excluded_codes,
    )


def snapshot_key_violations(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return ids that violate the reporting table's key constraint, with their source books."""
    return combined.snapshot_key_violations(
        combined.get_snapshot_keys(Book(spark, data_dir, settings))
    )


def contract_scope(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Report why each known contract is included in or excluded from the in-house snapshot."""
    book = Book(spark, data_dir, settings)
    return scope.contract_scope(
        book.contracts,
        book.charges,
        settings.run_day,
        settings.rules,
        book.excluded_codes,
    )


def overdue_charges(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return the individual charges behind the overdue measures."""
    book = Book(spark, data_dir, settings)
    return parts.overdue_charges(
        book.charges_with_ids, settings.run_day, settings.rules
    )


def contract_balances(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute balances, payments received and latest payment time per open in-house contract."""
    book = Book(spark, data_dir, settings)
    return parts.contract_balances(
        book.contracts,
        book.charges,
        settings.run_day,
        settings.rules,
        book.excluded_codes,
    )


def receivables_to_date(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Sum monthly payments due and penalties owed per open contract, regardless of funder."""
    book = Book(spark, data_dir, settings)
    return parts.receivables_to_date(
        book.contracts, book.charges, settings.run_day, settings.rules
    )


def arrears_summary(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return every overdue contract in the ledger, with its overdue amounts and dates."""
    book = Book(spark, data_dir, settings)
    return parts.arrears_summary(book.charges, settings.run_day, settings.rules)


def term_due_dates(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each term's due date and the number of days from it to the run day."""
    return parts.term_due_dates(
        Book(spark, data_dir, settings).charges, settings.run_day
    )


def repaid_terms(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Count repaid terms per contract across the whole ledger."""
    return parts.repaid_terms(Book(spark, data_dir, settings).charges, settings.rules)


def partner_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Aggregate the term-derived measures for each partner contract, with or without a header."""
    book = Book(spark, data_dir, settings)
    return partner.partner_rollup(book.partner_terms, settings.run_day, settings.rules)
