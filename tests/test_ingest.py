"""Test that ingestion jobs are idempotent and independent of how their input is batched."""

from dataclasses import replace
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duebook import Book
from duebook.plans.ingest import archive, catalog, ledger_changes, partner_feed, queries
from duebook.plans.quality import validation
from duebook.settings import PINNED_SETTINGS
from duebook.sources.readers import SchemaError
from duebook.sources.schemas import LEDGER, LEDGER_CHANGES
from duebook.sources.versioned import COMPACTION_SETTING, VersionedTable
from tests.books import RUN_DAY
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_matches_reference_query,
    assert_same_rows,
    fail_on_read,
    get_physical_plan,
    count_shuffled_rows,
    override_spark_conf,
    run_reference_query,
    inject_failure,
)


@pytest.fixture
def book(spark, messy_book):
    return Book(spark, messy_book, PINNED_SETTINGS)


def test_loaded_tables_support_catalog_reads_and_partition_overwrite(
    spark, book, tmp_path
):
    database = f"books_{uuid4().hex}"
    output_dir = str(tmp_path)
    for _ in range(2):
        catalog.load_source_tables(book, database, output_dir)
    settings = replace(
        PINNED_SETTINGS, tables={name: f"{database}.{name}" for name in catalog.EXPORTS}
    )
    loaded_book = Book(spark, None, settings)
    for name in catalog.EXPORTS:
        assert_same_rows(loaded_book.table(name).collect(), book.table(name).collect())

    is_run_day = F.col("dt") == RUN_DAY
    assert "PartitionFilters: [isnotnull(dt" in get_physical_plan(
        loaded_book.contracts.where(is_run_day)
    )
    corrected_df = book.table("contracts").where(is_run_day & (F.col("applyid") < 5))
    next_day_df = corrected_df.withColumn("dt", F.lit(date(2020, 3, 16)))
    catalog.overwrite_register_partition(corrected_df, RUN_DAY, database, output_dir)
    catalog.overwrite_register_partition(
        next_day_df, date(2020, 3, 16), database, output_dir
    )
    expected_df = (
        book.table("contracts")
        .where(~is_run_day)
        .union(corrected_df)
        .union(next_day_df)
    )
    assert_same_rows(loaded_book.table("contracts").collect(), expected_df.collect())


def test_load_preserves_extra_columns_and_uses_stable_database_name(
    spark, book, tmp_path
):
    book.partner_plan.withColumn("Our.Note", F.lit("x")).write.parquet(
        path := str(tmp_path / "p")
    )
    settings = replace(PINNED_SETTINGS, tables={"partner_plan": path})
    profile_df = queries.load_source_tables(spark, book.data_dir, settings)
    (column_stats,) = profile_df.where("column_name = 'Our.Note'").collect()
    assert column_stats[2:] == (book.partner_plan.count(), 0, 1)
    assert (
        spark.table(f"duebook_{book.short_id}.partner_plan").columns[-1] == "Our.Note"
    )


def test_load_rejects_invalid_schema_before_writing(spark, book, tmp_path):
    book.partner_terms.drop("status").write.parquet(path := str(tmp_path / "terms"))
    settings = replace(
        PINNED_SETTINGS, tables={"partner_terms": path}, database="never_made"
    )
    with pytest.raises(SchemaError, match="status is missing"):
        queries.load_source_tables(spark, book.data_dir, settings)
    assert not spark.catalog.databaseExists("never_made")


def test_load_does_not_overwrite_managed_table(spark, book, tmp_path):
    database = f"books_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.partner_plan")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.load_source_tables(book, database, str(tmp_path))
    assert spark.table(f"{database}.partner_plan").count() == 3


def test_feed_ingest_is_idempotent_and_quarantines_raw_invalid_lines(
    spark, book, tmp_path
):
    feed_df = book.table("partner_feed")
    store = partner_feed.FeedStore(spark, str(tmp_path))
    with inject_failure(VersionedTable, "commit", on_call=2):
        store.ingest(feed_df.where("lineid < 200"))
    for _ in range(2):
        store.ingest(feed_df)
    assert_matches_reference_query(store.read(), "partner_feed_ingest", book.data_dir)
    assert set(store.quarantine.read_all().drop("problem").collect()) < set(
        feed_df.collect()
    )
    assert list(tmp_path.glob("lines/*/filedate=2020-03-16"))


def test_upsert_handles_out_of_order_and_replayed_files_across_compactions(
    spark, book, tmp_path
):
    with override_spark_conf(spark, {COMPACTION_SETTING: "2"}):
        for days in ([19], [18], [17, 18], [16, 19]):
            batch_df = book.table("partner_feed").where(F.day("filedate").isin(days))
            merged_df = partner_feed.upsert_partner_terms(
                book.partner_terms, batch_df, str(tmp_path)
            )
    assert len(list(tmp_path.glob("copies/*"))) == 2
    assert_matches_reference_query(merged_df, "partner_terms_upsert", book.data_dir)


def test_merge_handles_out_of_order_and_replayed_changes_after_failure(book, tmp_path):
    changes_df = book.table("schedule_changes")
    output_dir = str(tmp_path)
    ledger_changes.merge_ledger_changes(
        book.ledger, changes_df.where("changeid >= 250"), output_dir
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        ledger_changes.merge_ledger_changes(
            book.ledger, fail_on_read(changes_df), output_dir
        )
    older_changes_df = changes_df.where("changeid < 300")
    merged_df = ledger_changes.merge_ledger_changes(
        book.ledger, older_changes_df, output_dir
    )
    assert_matches_reference_query(merged_df, "ledger_change_merge", book.data_dir)


def test_incremental_merge_writes_only_changed_charges(book, tmp_path):
    def count_written_rows():
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    changes_df = book.table("schedule_changes")
    ledger_changes.merge_ledger_changes(
        book.ledger, changes_df.where("changeid < 449"), str(tmp_path)
    )
    initial_count = count_written_rows()
    for _ in range(2):
        merged_df = ledger_changes.merge_ledger_changes(
            book.ledger, changes_df, str(tmp_path)
        )
    assert count_written_rows() == initial_count + 1
    assert_matches_reference_query(merged_df, "ledger_change_merge", book.data_dir)


@pytest.mark.usefixtures("large_scale_plans")
def test_merge_does_not_shuffle_unchanged_charges(spark):
    ledger_df = (
        spark.range(20_000).selectExpr("id AS chargeid", "1 AS seqno").to(LEDGER)
    )
    changes_df = spark.range(50).selectExpr(
        "id AS changeid",
        "id * 400 AS chargeid",
        "if(id < 10, 'D', 'U') AS changetype",
        "2 AS seqno",
    )
    merged_df = ledger_changes.apply_ledger_changes(
        ledger_df, changes_df.to(LEDGER_CHANGES)
    )
    assert count_shuffled_rows(merged_df) < 2000
    counts_by_term_df = (
        ledger_changes.get_active_charges(merged_df).groupBy("seqno").count()
    )
    assert_same_rows(counts_by_term_df.collect(), [(1, 19_950), (2, 40)])


def test_archive_split_preserves_all_ledger_rows(book, tmp_path):
    for _ in range(2):
        split_df = archive.split_ledger(
            book.ledger, book.contracts, RUN_DAY, str(tmp_path)
        )
    assert_same_rows(
        split_df.select(book.ledger.columns).collect(), book.ledger.collect()
    )
    partitions = {path.name for path in tmp_path.glob("*/store=archive/*")}
    _, summary = run_reference_query("closed_contract_archive", book.data_dir)
    assert partitions and partitions == {
        f"close_year={year}" for _, year, *_ in summary if year
    }


def test_validation_splits_all_ledger_rows_into_clean_and_quarantined(book, tmp_path):
    rows = validation.validate_ledger(
        book.ledger, book.contracts, str(tmp_path)
    ).collect()
    assert_same_rows([row[:-2] for row in rows], book.ledger.collect())
    outcomes = {(row.verdict, bool(row.problems)) for row in rows}
    assert outcomes == {(validation.CLEAN, False), (validation.QUARANTINED, True)}
