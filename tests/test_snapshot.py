"""Tests for snapshot business rules, using a hand-calculated example, and physical plans."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from duebook import Book, Rules
from duebook.operators.tasks import BYTES_PER_TASK_SETTING, estimate_source_bytes
from duebook.plans.reports.queries import collection_worklist
from duebook.plans.snapshot import parts, queries, steps
from duebook.plans.snapshot.inhouse import inhouse_snapshot
from duebook.plans.snapshot.layout import SNAPSHOT
from duebook.registry import QUERIES
from duebook.settings import PINNED_SETTINGS
from duebook.sources.ledger import normalize_schedule
from duebook.sources.schemas import LEDGER
from tests import worked_example
from tests.books import RUN_DAY, write_book
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    SMALL_SHUFFLE_PARTITION_CONF,
    assert_matches_reference_query,
    assert_same_rows,
    override_conf_for_task_count,
    get_max_task_share,
    get_max_tasks_per_stage,
    get_physical_plan,
    get_max_buffered_rows_per_task,
    get_executed_scans,
    override_spark_conf,
)


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_book(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


def test_snapshot_matches_worked_example(spark, example):
    snapshot = queries.delinquency_snapshot(spark, example)
    assert snapshot.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SNAPSHOT
    ]
    assert_same_rows(snapshot.collect(), worked_example.SNAPSHOT_ROWS)


def test_snapshot_ignores_duplicate_contract_rows(spark, tmp_path):
    tables = worked_example.extend_example_tables(
        contracts=worked_example.TABLES["contracts"]
    )
    snapshot = queries.delinquency_snapshot(spark, write_book(tmp_path, **tables))
    assert_same_rows(snapshot.collect(), worked_example.SNAPSHOT_ROWS)


def test_missing_contracts_for_run_day_returns_only_partner_rows(spark, example):
    settings = replace(PINNED_SETTINGS, run_day=date(2020, 3, 16))
    snapshot = queries.delinquency_snapshot(spark, example, settings)
    assert sorted(row.applyid for row in snapshot.select("applyid").collect()) == [
        7,
        11,
    ]


def test_id_in_both_inhouse_and_partner_books_is_key_violation(spark, tmp_path):
    inhouse_contract = {"applyid": 7, "applycd": "c7", "dt": RUN_DAY, "fininstid": 4}
    book = write_book(
        tmp_path, **worked_example.extend_example_tables(contracts=[inhouse_contract])
    )
    assert_same_rows(
        queries.snapshot_key_violations(spark, book).collect(), [(7, 2, 1, 1, 2)]
    )


def test_unparseable_payment_time_is_treated_as_unpaid(spark, tmp_path):
    first, *rest = worked_example.TABLES["repay_schedule"]
    legacy_row = first | {
        "repaydate": " 2020-01-10",
        "realpaiddate": "",
        "repaymonth": 202001,
    }
    tables = worked_example.TABLES | {
        "repay_schedule": rest,
        "legacy_schedule": [legacy_row],
    }
    snapshot = queries.snapshot_from_mixed_ledgers(
        spark, write_book(tmp_path, **tables)
    )
    metric_columns = ["remainseed", "dueseqno", "chuckflg", "overduedays", "leasehold"]
    assert snapshot.where("applyid = 1").select(metric_columns).collect() == [
        (3000, 1, 0, 65, 0)
    ]


def test_settings_override_exclusions_and_rules(spark, example):
    rules = Rules(funders=(4,), waived_flag=8, cancelled_flag=6, balloon=())
    settings = replace(PINNED_SETTINGS, excluded_codes=("C1", "C5"), rules=rules)
    snapshot = queries.snapshot_with_custom_rules(spark, example, settings)
    actual_rows = snapshot.select("applycd", "dueseqno", "dueseed").collect()
    assert_same_rows(actual_rows, [("C4", 1, 400), ("X8", None, None)])

    excluded_df = queries.contract_scope(spark, example, settings).where(
        "verdict = 'excluded'"
    )
    assert sorted(row.applycd for row in excluded_df.collect()) == ["C1", "C5"]


def test_snapshot_is_independent_of_row_order_and_partitioning(spark, messy_book):
    book = Book(spark, messy_book, PINNED_SETTINGS)
    shuffled_charges = book.charges.repartition(7).sortWithinPartitions("amount")
    assert_same_rows(
        inhouse_snapshot(
            book.contracts.repartition(3), shuffled_charges, RUN_DAY
        ).collect(),
        inhouse_snapshot(book.contracts, book.charges, RUN_DAY).collect(),
    )


def test_task_count_uses_file_sizes_for_catalog_ledger_without_stats(
    spark, messy_book, tmp_path
):
    ledger_dir = tmp_path / "ledger 100%"
    name = "snapshot_from_mixed_ledgers"
    ledger = Book(spark, messy_book, PINNED_SETTINGS).ledger.withColumn(
        "office", F.lit("north: [1]")
    )
    ledger.write.saveAsTable(
        "unanalysed_ledger", partitionBy="office", path=str(ledger_dir)
    )
    settings = replace(PINNED_SETTINGS, tables={"repay_schedule": "unanalysed_ledger"})

    def run_and_verify_query():
        assert_matches_reference_query(
            QUERIES[name](spark, messy_book, settings), name, messy_book
        )

    try:
        stored_bytes = sum(
            path.stat().st_size for path in ledger_dir.rglob("*.parquet")
        )
        assert (
            estimate_source_bytes(Book(spark, messy_book, settings).charges)
            == stored_bytes
        )
        with override_spark_conf(
            spark, {BYTES_PER_TASK_SETTING: str(stored_bytes // 32)}
        ):
            assert get_max_tasks_per_stage(spark, run_and_verify_query) >= 32
    finally:
        spark.sql("DROP TABLE unanalysed_ledger")


@pytest.mark.usefixtures("large_scale_plans")
def test_custom_rules_snapshot_scales_join_parallelism(spark, messy_book):
    with override_conf_for_task_count(spark, messy_book, 16):
        snapshot = queries.snapshot_with_custom_rules(spark, messy_book)
        assert snapshot.rdd.getNumPartitions() >= 16
        assert_matches_reference_query(
            snapshot, "snapshot_with_custom_rules", messy_book
        )


def test_large_ledger_tasks_do_not_buffer_entire_input_split(spark, messy_book):
    n_charges = Book(spark, messy_book, PINNED_SETTINGS).ledger.count()
    with override_conf_for_task_count(spark, messy_book, 201), override_spark_conf(
        spark, SMALL_SHUFFLE_PARTITION_CONF
    ):
        snapshot = queries.snapshot_with_custom_rules(spark, messy_book)
        assert 0 < get_max_buffered_rows_per_task(snapshot) < n_charges / 10
        assert_matches_reference_query(
            snapshot, "snapshot_with_custom_rules", messy_book
        )


@pytest.mark.parametrize("n_tasks, split_size", [(100, "128m"), (201, "128b")])
def test_skips_rebalance_for_few_tasks_or_small_splits(
    spark, messy_book, n_tasks, split_size
):
    split_conf = {"spark.sql.files.maxPartitionBytes": split_size}
    with override_conf_for_task_count(spark, messy_book, n_tasks), override_spark_conf(
        spark, split_conf
    ):
        assert "REBALANCE" not in get_physical_plan(
            queries.inhouse_snapshot(spark, messy_book)
        )


def test_plan_scans_each_source_once_with_column_pruning_and_filter_pushdown(
    spark, example
):
    plan = get_physical_plan(queries.delinquency_snapshot(spark, example))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    for column in ("paytype", "fininstid", "ovdprinpenint", "termenddate"):
        assert sum(column in scan for scan in scans) == 1
    assert "EqualTo(dt,2020-03-15)" in plan
    for unwanted in (
        "remark",
        "chargeid",
        "Python",
        "NestedLoop",
        "SortAggregate",
        "Window",
    ):
        assert unwanted not in plan


@pytest.mark.usefixtures("large_scale_plans")
@pytest.mark.parametrize(
    "query", [queries.snapshot_key_violations, steps.key_violations]
)
def test_key_validation_does_not_scan_ledger(spark, example, query):
    assert not any(
        "repay_schedule" in path for path in query(spark, example).inputFiles()
    )


@pytest.mark.usefixtures("large_scale_plans")
@pytest.mark.parametrize(
    "query",
    [steps.contract_charges, steps.contract_matured_charges, queries.overdue_charges],
)
def test_large_joins_scan_ledger_at_most_twice_and_push_down_filters(
    spark, messy_book, query
):
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            1
            <= sum(
                "repay_schedule" in s
                for s in get_executed_scans(query(spark, messy_book))
            )
            <= 2
        )
        filtered_plan = get_physical_plan(
            query(spark, messy_book).where("applyid = 7").select("amount")
        )
    (main_scan,) = (line for line in filtered_plan.splitlines() if "amount:" in line)
    assert "EqualTo(applyid,7)" in main_scan and "resultflg:" not in main_scan


@pytest.mark.usefixtures("large_scale_plans")
def test_large_joins_distribute_skewed_term_across_tasks(spark):
    ledger = spark.range(6000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, id % 50, 0) AS applyid",
        "1 AS seqno",
        "16 AS paytype",
        "cast(id AS decimal(18,2)) AS amount",
        "if(id = 3, 6, 0) AS resultflg",
    )
    charges = normalize_schedule(ledger.to(LEDGER))
    contracts = ledger.select("applyid").distinct()
    assert get_max_task_share(parts.contract_charges(contracts, charges)) < 0.5
    with override_spark_conf(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert get_max_task_share(parts.drop_waived_terms(charges, charges)) < 0.5


def test_loose_types_cast_string_dates_and_preserve_partition_pruning(
    spark, example, tmp_path
):
    contracts = Book(spark, example, PINNED_SETTINGS).table("contracts")
    string_dates_df = contracts.withColumns(
        {name: F.col(name).cast("string") for name in ("dt", "closedate")}
    )
    string_dates_df.write.parquet(
        contracts_dir := str(tmp_path / "register"), partitionBy="dt"
    )
    for pruned_day in ("2020-03-01", "unknown"):
        (tmp_path / "register" / f"dt={pruned_day}").mkdir()
        (tmp_path / "register" / f"dt={pruned_day}" / "part.parquet").write_text(
            "not to be read"
        )

    source_df = spark.read.schema(string_dates_df.schema).parquet(contracts_dir)
    settings = replace(PINNED_SETTINGS, tables={"contracts": source_df})
    with pytest.raises(ValueError, match="dt is string"):
        queries.delinquency_snapshot(spark, example, settings)
    snapshot = queries.delinquency_snapshot(
        spark, example, replace(settings, loose_types=True)
    )
    assert_same_rows(snapshot.collect(), worked_example.SNAPSHOT_ROWS)


def test_worklist_applies_window_group_limit_before_shuffle(spark, example):
    assert "row_number(), 20, Partial" in get_physical_plan(
        collection_worklist(spark, example)
    )
