"""Tests for late-arriving changes, failures and restarts in the streaming jobs."""

import os
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from duebook.registry import QUERIES
from duebook.settings import PINNED_SETTINGS
from duebook.sources.schemas import ID, TEXT, columns
from duebook.sources.versioned import COMPACTION_SETTING
from duebook.streaming import history
from duebook.streaming.arrears import ArrearsJob
from duebook.streaming.feed import read_changes
from duebook.streaming.hourly import HourlyCollectionsJob
from duebook.streaming.job import filter_to_changed_charges
from duebook.streaming.recoveries import RecoveriesJob, failed_debit_recoveries
from duebook.streaming.results import ResultTable
from duebook.streaming.reversals import ReversalsJob
from duebook.streaming.sessions import DebitSessionsJob
from tests.books import generate_edge_case_tables, write_book, write_table
from tests.support import (
    assert_matches_reference_query,
    assert_same_rows,
    fail_on_read,
    override_conf_for_task_count,
    create_dataframe,
    count_shuffled_rows,
    override_spark_conf,
    inject_failure,
)

NOON = datetime(2020, 3, 20, 12)
ONE_MICROSECOND = timedelta(microseconds=1)
ONE_WEEK = timedelta(days=7)


class ChangeFeed:
    """A file-based CDC source that delivers change files in order, one per micro-batch."""

    def __init__(self, folder):
        self.folder = folder
        folder.mkdir()

    def deliver(self, *changes):
        file_index = len(list(self.folder.iterdir()))
        write_table(
            path := self.folder / f"{file_index}.parquet",
            "schedule_changes",
            list(changes),
        )
        os.utime(path, (file_index, file_index))

    def stream(self, spark):
        return read_changes(spark, str(self.folder), files_per_batch=1)


@pytest.fixture
def feed(tmp_path):
    return ChangeFeed(tmp_path / "feed")


def change(changeid, event_time, paid, **overrides):
    return {
        "changeid": changeid,
        "chargeid": 1,
        "changetype": "U",
        "changedat": event_time,
        "receivedat": event_time,
        "applyid": 1,
        "amount": Decimal(10),
        "resultflg": 1 if paid else 2,
        "realpaiddate": event_time if paid else None,
    } | overrides


@pytest.mark.parametrize(
    ("name", "after_storing"),
    [
        ("stream_arrears", False),
        ("stream_hourly_collections", True),
        ("stream_debit_sessions", True),
        ("stream_failed_debit_recovery", False),
        ("stream_payment_reversals", True),
    ],
)
def test_job_resumes_after_mid_batch_failure(
    spark, tmp_path, feed, name, after_storing
):
    tables = generate_edge_case_tables(seed=2)
    book = write_book(tmp_path / "book", **tables)
    changes = tables["schedule_changes"]
    dir_settings = {
        "change_feed_dir": str(feed.folder),
        "output_dir": str(tmp_path / "output"),
    }
    settings = replace(PINNED_SETTINGS, run_day=date(2020, 4, 15), **dir_settings)

    feed.deliver(*changes[150:])
    with inject_failure(ResultTable, "replace", on_call=1, after=after_storing):
        QUERIES[name](spark, book, settings)
    feed.deliver(*changes[:300])
    assert (
        assert_matches_reference_query(QUERIES[name](spark, book, settings), name, book)
        > 0
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_rerun_processes_records_appended_to_change_log(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(history, "MERGE_FACTOR", 2)
    tables = generate_edge_case_tables(seed=3)
    changes = tables.pop("schedule_changes")
    settings = replace(
        PINNED_SETTINGS, output_dir=str(tmp_path / "output"), replay_batches=1
    )
    for n_changes, run_day in (
        (len(changes) // 2, date(2020, 1, 2)),
        (None, date(2020, 4, 15)),
    ):
        book = write_book(
            tmp_path / "book", **tables, schedule_changes=changes[:n_changes]
        )
        result = QUERIES[name](spark, book, replace(settings, run_day=run_day))
    assert assert_matches_reference_query(result, name, book) > 0


@pytest.mark.usefixtures("large_scale_plans")
@pytest.mark.parametrize("name", ["stream_payment_reversals", "stream_arrears"])
def test_initial_load_of_large_ledger_writes_log_in_parallel(
    spark, tmp_path, messy_book, name
):
    settings = replace(
        PINNED_SETTINGS,
        run_day=date(2020, 4, 15),
        output_dir=str(tmp_path),
        replay_batches=1,
    )
    with (
        override_spark_conf(spark, {history.PARTITIONS_SETTING: "2"}),
        override_conf_for_task_count(spark, messy_book, 10),
    ):
        assert_matches_reference_query(
            QUERIES[name](spark, messy_book, settings), name, messy_book
        )
    initial_files = tmp_path.glob(f"{name}/log/version=0000000000-*/part=*/*.parquet")
    row_counts = [pq.read_metadata(path).num_rows for path in initial_files]
    assert max(row_counts) < sum(row_counts) / 5


@pytest.mark.usefixtures("large_scale_plans")
def test_batch_avoids_shuffling_unchanged_charges(spark):
    logged_charges = spark.range(20_000).selectExpr("id AS chargeid")
    changes = spark.range(100).selectExpr("id % 50 * 400 AS chargeid")
    changed_charges = filter_to_changed_charges(logged_charges, changes)
    assert count_shuffled_rows(changed_charges) < 2000
    assert sorted(row.chargeid for row in changed_charges.collect()) == list(
        range(0, 20_000, 400)
    )


def corrupt_other_partitions(table_dir, intact_partition):
    """Corrupt all data files outside `intact_partition` so any job that reads them fails."""
    other_files = set(table_dir.glob("*/part=*/*.parquet")) - set(
        table_dir.glob(f"*/part={intact_partition}/*")
    )
    assert other_files
    for path in other_files:
        path.write_text("not to be read")


def test_arrears_batch_reads_only_affected_partitions(spark, tmp_path, feed):
    term = {
        "seqno": 1,
        "paytype": 12,
        "repaydate": NOON - ONE_WEEK,
        "repaymonth": "202003",
    }
    charges = [
        term | {"chargeid": n, "applyid": n, "amount": Decimal(n)} for n in range(1, 9)
    ]
    ledger = create_dataframe(spark, "repay_schedule", charges)
    job_dir = tmp_path / "job"
    feed.deliver(
        *[change(n, NOON, paid=False, **charge) for n, charge in enumerate(charges)]
    )
    ArrearsJob(ledger, str(job_dir), NOON.date()).catch_up(feed.stream(spark))

    job = ArrearsJob(fail_on_read(ledger), str(job_dir), NOON.date())
    for name, table in (("log", job.log), ("tallies", job.tallies)):
        corrupt_other_partitions(
            job_dir / name, *table.partitions_of(ledger.where("applyid = 1"))
        )
    feed.deliver(change(99, NOON, paid=True, **charges[0]))
    overdue = job.catch_up(feed.stream(spark)).select("applyid", "dueseed").collect()
    assert sorted(overdue) == [(n, n) for n in range(2, 9)]


def test_hourly_batch_reads_only_affected_day_after_log_compaction(
    spark, tmp_path, feed
):
    job = HourlyCollectionsJob(spark, str(tmp_path / "job"))
    n_days = history.MERGE_FACTOR + 1
    for n in range(n_days):
        feed.deliver(change(n, NOON + timedelta(days=n), paid=True))
    job.catch_up(feed.stream(spark))
    assert (
        len({path.split("/")[-3] for path in job.log.up_to(n_days).inputFiles()}) == 2
    )
    assert not (tmp_path / "job" / "progress" / "state").exists()

    corrupt_other_partitions(
        tmp_path / "job" / "log", (NOON - datetime(1970, 1, 1)).days
    )
    feed.deliver(change(0, NOON, paid=True), change(99, NOON, paid=True))
    hourly_rows = sorted(job.catch_up(feed.stream(spark)).collect())
    assert [row.n_paid for row in hourly_rows] == [2] + [1] * (n_days - 1)


def test_late_change_merges_two_sessions(spark, tmp_path, feed):
    job = DebitSessionsJob(spark, str(tmp_path / "job"))
    half_hour = timedelta(minutes=30)
    feed.deliver(
        change(1, NOON, paid=False), change(3, NOON + 2 * half_hour, paid=True)
    )
    assert job.catch_up(feed.stream(spark)).count() == 2
    feed.deliver(change(2, NOON + half_hour, paid=False))
    assert job.catch_up(feed.stream(spark)).collect() == [
        (1, NOON, NOON + 2 * half_hour, 1, 2, 10)
    ]


def test_late_delete_retracts_reversal_alert(spark, tmp_path, feed):
    ledger = create_dataframe(
        spark, "repay_schedule", [{"chargeid": 1, "realpaiddate": NOON - ONE_WEEK}]
    )
    job = ReversalsJob(ledger, str(tmp_path / "job"))
    feed.deliver(change(2, NOON, paid=False))
    assert job.catch_up(feed.stream(spark)).collect() == [
        (2, 1, 1, 10, NOON, NOON - ONE_WEEK)
    ]
    feed.deliver(change(1, NOON, paid=True, changetype="D"))
    assert job.catch_up(feed.stream(spark)).collect() == []


def test_late_changes_are_quarantined_and_deduplicated(spark, tmp_path, feed):
    lateness_cutoff = NOON + timedelta(days=1)
    late_change = change(
        2, NOON, paid=True, receivedat=lateness_cutoff + ONE_MICROSECOND
    )
    feed.deliver(change(1, NOON, paid=True, receivedat=lateness_cutoff), late_change)
    feed.deliver(late_change)
    job = HourlyCollectionsJob(spark, str(tmp_path / "job"))
    assert job.catch_up(feed.stream(spark)).collect() == [(NOON, 1, 1, 10, 0, 0, 1)]
    assert (
        job.late_changes().collect()
        == create_dataframe(spark, "schedule_changes", [late_change]).collect()
    )


def test_batch_updates_only_failed_debits_within_recovery_window(spark, tmp_path, feed):
    feed.deliver(change(5, NOON, paid=False))
    feed.deliver(change(6, NOON + ONE_WEEK, paid=True))
    feed.deliver(change(1, NOON - ONE_WEEK, paid=False))
    recoveries = RecoveriesJob(spark, str(tmp_path / "job")).catch_up(
        feed.stream(spark)
    )
    assert_same_rows(
        recoveries.select("changeid", "recovery_changeid").collect(),
        [(1, None), (5, 6)],
    )


def test_recovery_ignores_payments_outside_seven_day_window(spark):
    payment_times = {
        1: [
            NOON - ONE_MICROSECOND,
            NOON + ONE_WEEK + ONE_MICROSECOND,
            NOON + ONE_WEEK,
            NOON,
        ],
        2: [NOON + ONE_WEEK + ONE_MICROSECOND, NOON, NOON + ONE_MICROSECOND],
        3: [NOON - ONE_MICROSECOND, NOON + ONE_WEEK + ONE_MICROSECOND],
    }
    changes = [
        change(10 * charge_id + n, event_time, paid=n > 0, chargeid=charge_id)
        for charge_id, times in payment_times.items()
        for n, event_time in enumerate([NOON, *times])
    ]
    recoveries = failed_debit_recoveries(
        create_dataframe(spark, "schedule_changes", changes)
    )
    matches = recoveries.select("changeid", "recovery_changeid").collect()
    assert_same_rows(matches, [(10, 13), (20, 22), (30, None)])


def test_result_table_replaces_all_rows_per_key_across_compactions(spark, tmp_path):
    schema = columns(key=ID, value=TEXT)
    table = ResultTable(spark, str(tmp_path), schema, "key")

    def create_df(*pairs):
        return create_dataframe(
            spark, schema, [dict(zip(schema.names, pair)) for pair in pairs]
        )

    with override_spark_conf(spark, {COMPACTION_SETTING: "2"}):
        table.start_from(0, create_df((1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")))
        table.replace(1, create_df((1, "f")))
        table.replace(2, create_df((5, "g")), keys=create_df((2,)).select("key"))
        table.replace(3, create_df((3, "h"), (3, "i")))
        table.replace(3, create_df((4, "replayed")))
    assert list(table.copies.folders()) == [0, 2]
    assert_same_rows(
        table.read().collect(), [(1, "f"), (3, "h"), (3, "i"), (4, "e"), (5, "g")]
    )
