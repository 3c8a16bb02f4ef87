"""Queries that run a streaming job on a book's available changes and return its stored results."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.book import Book
from duebook.settings import PINNED_SETTINGS, Settings
from duebook.streaming.arrears import ArrearsJob
from duebook.streaming.feed import read_changes
from duebook.streaming.hourly import HourlyCollectionsJob
from duebook.streaming.job import ChangeJob
from duebook.streaming.recoveries import RecoveriesJob
from duebook.streaming.reversals import ReversalsJob
from duebook.streaming.sessions import DebitSessionsJob

# The changes occur after the pinned run day, so arrears default to a run day one month later.
_PINNED_NEXT_MONTH = replace(PINNED_SETTINGS, run_day=date(2020, 4, 15))


def stream_arrears(
    spark: SparkSession, data_dir: str, settings: Settings = _PINNED_NEXT_MONTH
) -> DataFrame:
    """Return each contract's arrears as of the run day, updated from the change feed."""
    book = Book(spark, data_dir, settings)
    output_dir = book.output_folder("stream_arrears")
    return _process_available_changes(
        ArrearsJob(book.ledger, output_dir, settings.run_day, settings.rules), book
    )


def stream_hourly_collections(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return hourly payment and failed debit totals. Late changes are stored separately."""
    book = Book(spark, data_dir, settings)
    output_dir = book.output_folder("stream_hourly_collections")
    return _process_available_changes(
        HourlyCollectionsJob(spark, output_dir, settings.rules), book
    )


def stream_debit_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each contract's debit attempts, aggregated into sessions."""
    book = Book(spark, data_dir, settings)
    output_dir = book.output_folder("stream_debit_sessions")
    return _process_available_changes(
        DebitSessionsJob(spark, output_dir, settings.rules), book
    )


def stream_failed_debit_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each failed debit with the payment that recovered it within a week, if any."""
    book = Book(spark, data_dir, settings)
    output_dir = book.output_folder("stream_failed_debit_recovery")
    return _process_available_changes(
        RecoveriesJob(spark, output_dir, settings.rules), book
    )


def stream_payment_reversals(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return an alert for every charge that reverted from paid to unpaid."""
    book = Book(spark, data_dir, settings)
    output_dir = book.output_folder("stream_payment_reversals")
    return _process_available_changes(ReversalsJob(book.ledger, output_dir), book)


def _process_available_changes(job: ChangeJob, book: Book) -> DataFrame:
    """Run the job on the live feed if one is configured; otherwise replay the stored change log."""
    if book.settings.change_feed_dir:
        return job.catch_up(read_changes(book.spark, book.settings.change_feed_dir))
    return job.replay(book.table("schedule_changes"), book.settings.replay_batches)
