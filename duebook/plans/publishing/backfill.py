"""Backfill the snapshot history, which is partitioned by run day."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from duebook.book import Book
from duebook.plans.snapshot.layout import DATED_SNAPSHOT
from duebook.plans.snapshot.many_days import snapshots_for_days
from duebook.sources.versioned import DailyTable

log = logging.getLogger(__name__)

# Days computed per pass over the ledger. An interruption loses at most the pass in progress.
DAYS_PER_PASS = 31


def snapshot_history(spark: SparkSession, folder: str) -> DailyTable:
    """Return the snapshot history table stored in `folder`."""
    return DailyTable(spark, folder, DATED_SNAPSHOT, "run_day")


def backfill(
    book: Book,
    history: DailyTable,
    rerun: Sequence[date] = (),
    days_per_pass: int = DAYS_PER_PASS,
) -> list[date]:
    """Backfill register days that are missing from the history or listed in `rerun`, and return them."""
    register_days = {
        row.dt for row in book.contracts.select("dt").dropna().distinct().collect()
    }
    completed_days = history.folders().keys() - set(rerun)
    pending_days = sorted(register_days - completed_days)
    for start in range(0, len(pending_days), days_per_pass):
        recompute_days(book, history, pending_days[start : start + days_per_pass])
    return pending_days


def recompute_days(book: Book, history: DailyTable, days: Sequence[date]) -> None:
    """Compute snapshots for `days` and overwrite only those partitions of the history."""
    snapshots = snapshots_for_days(
        book.contracts,
        book.charges,
        book.partner_plan,
        book.partner_terms,
        days,
        book.settings.rules,
        book.excluded_codes,
    )
    history.commit(snapshots.hint("rebalance", "run_day"), days)
    log.info(
        "Stored the snapshots of %d days from %s to %s", len(days), min(days), max(days)
    )
