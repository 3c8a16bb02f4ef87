"""Ingestion jobs. Each reads a folder of source tables and returns the data it stored."""

from pyspark.sql import DataFrame, SparkSession

from duebook.book import Book
from duebook.plans.ingest import (
    archive,
    catalog,
    ledger_changes,
    partner_feed,
    register,
)
from duebook.settings import PINNED_SETTINGS, Settings
from duebook.sources import ledger
from duebook.sources.versioned import VersionedTable


def load_source_tables(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Load the four raw exports into catalog tables, and profile every stored column."""
    book = Book(spark, data_dir, settings)
    database = settings.database or f"duebook_{book.short_id}"
    tables = catalog.load_source_tables(book, database, book.output_folder("warehouse"))
    return catalog.profile_tables(tables)


def normalize_text_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Convert the legacy ledger with its text dates to typed charges, flagging unparseable values."""
    legacy_ledger = Book(spark, data_dir, settings).table("legacy_schedule")
    return ledger.normalize_text_ledger(legacy_ledger.drop("applycd"))


def partner_feed_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Store the partner bank's raw lines as typed terms, and quarantine invalid lines."""
    book = Book(spark, data_dir, settings)
    store = partner_feed.FeedStore(spark, book.output_folder("partner_feed"))
    store.ingest(book.table("partner_feed"))
    return store.read()


def partner_terms_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Upsert the partner bank's daily updates into its term table."""
    book = Book(spark, data_dir, settings)
    return partner_feed.upsert_partner_terms(
        book.partner_terms,
        book.table("partner_feed"),
        book.output_folder("partner_terms"),
    )


def ledger_change_merge(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Apply the change log's inserts, updates and deletes to the stored ledger."""
    book = Book(spark, data_dir, settings)
    return ledger_changes.merge_ledger_changes(
        book.ledger, book.table("schedule_changes"), book.output_folder("merged_ledger")
    )


def contract_versions(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Store the contract register as SCD Type 2 versions with validity periods."""
    book = Book(spark, data_dir, settings)
    versions = register.contract_versions(book.contracts)
    table = VersionedTable(
        spark, book.output_folder("contract_versions"), versions.schema
    )
    return table.commit(versions)


def closed_contract_archive(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Split the ledger into a live store and an archive, and return their control totals."""
    book = Book(spark, data_dir, settings)
    folder = book.output_folder("split_ledger")
    return archive.summarize_stores(
        archive.split_ledger(book.ledger, book.contracts, settings.run_day, folder)
    )
