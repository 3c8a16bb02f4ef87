"""Test the output of publishing jobs after reruns and failures."""

import csv
import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from duebook import Book
from duebook.plans.publishing import backfill, exports, queries, refresh
from duebook.plans.snapshot.layout import SNAPSHOT
from duebook.settings import PINNED_SETTINGS
from duebook.sources.jdbc import embedded_target
from duebook.sources.versioned import DailyTable
from tests import worked_example
from tests.books import RUN_DAY, write_book
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_matches_reference_query,
    assert_same_rows,
    override_conf_for_task_count,
    create_dataframe,
    get_max_tasks_per_stage,
    run_reference_query,
    inject_failure,
)

DAY_BEFORE = date(2020, 3, 14)


@pytest.fixture
def settings(tmp_path):
    return replace(PINNED_SETTINGS, output_dir=str(tmp_path / "output"))


def create_snapshot_df(spark, *rows):
    column_names = ("applyid", "applycd", "overduedays")
    return create_dataframe(
        spark, SNAPSHOT, [dict(zip(column_names, row)) for row in rows]
    )


def list_latest_files(table, pattern):
    *_, latest_dir = table.folders().values()
    return list(Path(latest_dir.removeprefix("file:")).glob(pattern))


def test_validated_snapshot_accepts_valid_keys_and_records_violations(spark, tmp_path):
    snapshot = refresh.ValidatedSnapshot(spark, str(tmp_path))
    assert snapshot.offer(create_snapshot_df(spark, (1, "a"), (2, "b")), DAY_BEFORE)
    assert snapshot.verdicts.read().collect() == [(DAY_BEFORE, "accepted", None, 0)]

    assert not snapshot.offer(
        create_snapshot_df(spark, (1, "a"), (3, "c"), (3, "c"), (None, "d")), RUN_DAY
    )
    expected_violations = [(RUN_DAY, "refused", 3, 2), (RUN_DAY, "refused", None, 1)]
    assert_same_rows(snapshot.verdicts.read().collect(), expected_violations)
    stored_rows = snapshot.table.read().select("run_day", "applyid").collect()
    assert_same_rows(stored_rows, [(DAY_BEFORE, 1), (DAY_BEFORE, 2)])


def test_validated_snapshot_preserves_existing_rows_on_failed_refresh(spark, tmp_path):
    snapshot = refresh.ValidatedSnapshot(spark, str(tmp_path))
    snapshot.offer(create_snapshot_df(spark, (1, "a")), DAY_BEFORE)
    error_expr = (
        f"if(id = 3, raise_error('{INJECTED_FAILURE_MESSAGE}'), 'b') AS applycd"
    )
    failing_df = (
        spark.range(4, numPartitions=4)
        .selectExpr("id AS applyid", error_expr)
        .to(SNAPSHOT)
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        snapshot.offer(failing_df, RUN_DAY)
    assert snapshot.table.read().select("run_day", "applyid").collect() == [
        (DAY_BEFORE, 1)
    ]
    with inject_failure(refresh.ValidatedSnapshot, "_record", on_call=1):
        snapshot.offer(create_snapshot_df(spark, (2, "b")), RUN_DAY)
    assert snapshot.table.read().select("run_day", "applyid").collect() == [
        (DAY_BEFORE, 1)
    ]


def test_merged_snapshot_matches_source_and_applying_changes_is_idempotent(
    spark, tmp_path
):
    snapshot = refresh.MergedSnapshot(spark, str(tmp_path))
    snapshot.table.commit(
        create_snapshot_df(spark, (1, "a", None), (2, "b", None), (3, "c", 5))
    )
    source_df = create_snapshot_df(spark, (1, "a", None), (2, "b ", 0), (4, "d", 7))
    changes_df = snapshot.merge(source_df)
    expected = [
        (2, "update", "applycd,overduedays", None, 0),
        (3, "delete", None, 5, None),
        (4, "insert", None, None, 7),
    ]
    assert_same_rows(changes_df.drop("new_row").collect(), expected)
    assert_same_rows(snapshot.table.read().collect(), source_df.collect())
    assert_same_rows(
        refresh.apply_changes(snapshot.table.read(), changes_df).collect(),
        source_df.collect(),
    )


def test_next_merge_applies_changes_published_before_failure(spark, tmp_path):
    snapshot = refresh.MergedSnapshot(spark, str(tmp_path))
    with inject_failure(refresh, "apply_changes", on_call=1):
        snapshot.merge(create_snapshot_df(spark, (1, "a")))
    changes_df = snapshot.merge(create_snapshot_df(spark, (2, "b"))).select(
        "applyid", "change_kind"
    )
    assert_same_rows(changes_df.collect(), [(1, "delete"), (2, "insert")])
    assert snapshot.table.read().select("applyid").collect() == [(2,)]


def test_backfill_resumes_and_reruns_single_days(spark, messy_book, tmp_path):
    book = Book(spark, messy_book, PINNED_SETTINGS)
    history = backfill.snapshot_history(spark, str(tmp_path))
    with inject_failure(DailyTable, "commit", on_call=2):
        backfill.backfill(book, history, days_per_pass=3)
    assert backfill.backfill(book, history) == [RUN_DAY]

    previous_dirs = history.folders()
    backfill.backfill(book, history, rerun=[DAY_BEFORE])
    assert [day for day, _ in history.folders().items() - previous_dirs.items()] == [
        DAY_BEFORE
    ]
    assert len(list(tmp_path.glob("run_day=*"))) == 4
    assert_matches_reference_query(history.read(), "snapshot_backfill", messy_book)


@pytest.mark.usefixtures("large_scale_plans")
def test_backfill_parallelism_scales_with_ledger_size(spark, messy_book, settings):
    repartitioned_df = Book(spark, messy_book, PINNED_SETTINGS).ledger.repartition(3)
    settings = replace(settings, tables={"repay_schedule": repartitioned_df})

    def run_and_verify():
        history_df = queries.snapshot_backfill(spark, messy_book, settings)
        assert_matches_reference_query(history_df, "snapshot_backfill", messy_book)

    with override_conf_for_task_count(spark, messy_book, 24):
        assert get_max_tasks_per_stage(spark, run_and_verify) >= 24


def test_export_replaces_previous_version_and_is_valid_csv(
    spark, messy_book, tmp_path, settings
):
    other_data_dir = write_book(tmp_path / "other", **worked_example.TABLES)
    queries.funder_statement_export(spark, other_data_dir, settings)
    queries.funder_statement_export(spark, messy_book, settings)

    export_table = exports.get_funder_export_table(
        spark, f"{settings.output_dir}/funder_statements"
    )
    actual = []
    for path in list_latest_files(export_table, "fininstid=*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == exports.FUNDER_STATEMENT.names[1:]
        actual += [
            [path.parent.name.removeprefix("fininstid="), *record] for record in records
        ]
    _, expected = run_reference_query("funder_statement_export", messy_book)
    assert_same_rows(
        actual, [["" if v is None else str(v) for v in row] for row in expected]
    )


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    remarks = [None] + [
        "".join(c) for n in range(4) for c in product('\0",\\\r\n a', repeat=n)
    ]
    rows = [
        {"fininstid": 4, "applyid": n, "remark": remark}
        for n, remark in enumerate(remarks)
    ]
    statements_df = create_dataframe(spark, exports.FUNDER_STATEMENT, rows)
    exported_df = exports.export_funder_statements(statements_df, str(tmp_path))
    assert_same_rows(exported_df.collect(), statements_df.collect())


def test_statements_are_one_json_document_per_contract(spark, tmp_path, settings):
    queries.contract_statements(
        spark, write_book(tmp_path, **worked_example.TABLES), settings
    )
    table = exports.get_contract_statement_table(
        spark, f"{settings.output_dir}/contract_statements"
    )
    lines = [
        line
        for path in list_latest_files(table, "*.json")
        for line in path.read_text().split()
    ]
    documents = {
        doc["applyid"]: doc
        for doc in (json.loads(x, parse_float=Decimal) for x in lines)
    }
    assert sorted(documents) == [1, 3, 4, 5, 6] and len(lines) == 5
    assert [list(term.values()) for term in documents[3]["terms"]] == [
        [1, "2020-01-20", 550, 500, "2020-03-20T08:00:00.000000", 1],
        [2, "2020-02-20", 3000, 0, None, 2],
    ]
