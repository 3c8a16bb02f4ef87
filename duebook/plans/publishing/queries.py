"""Publishing jobs. Each reads a folder of source tables and returns the data it stored."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.book import Book
from duebook.plans.publishing import backfill, exports, refresh
from duebook.plans.snapshot.combined import build_book_snapshot, get_snapshot_keys
from duebook.settings import PINNED_SETTINGS, Settings
from duebook.sources import jdbc


def snapshot_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Backfill a snapshot for every day in the contract register, resuming any interrupted run."""
    book = Book(spark, data_dir, settings)
    history = backfill.snapshot_history(spark, book.output_folder("snapshot_history"))
    backfill.backfill(book, history, settings.rerun_days)
    return history.read()


def funder_statement_export(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Export open contracts as CSV files, partitioned by funder."""
    book = Book(spark, data_dir, settings)
    statements = exports.funder_statements(
        book.table("contracts"), book.charges, settings.run_day, settings.rules
    )
    return exports.export_funder_statements(
        statements, book.output_folder("funder_statements")
    )


def contract_statements(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Write one JSON account statement per contract, and return their entries."""
    book = Book(spark, data_dir, settings)
    statement_table = exports.get_contract_statement_table(
        spark, book.output_folder("contract_statements")
    )
    return exports.flatten_statements(
        statement_table.commit(exports.contract_statements(book.charges))
    )


def _get_reporting_target(book: Book) -> jdbc.JdbcTarget:
    """Return the configured JDBC target, falling back to an embedded table specific to this book."""
    return book.settings.target or jdbc.embedded_target(
        book.spark, f"delinquency_{book.short_id}"
    )
