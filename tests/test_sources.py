"""Tests for source readers, versioned tables, scratch storage and JDBC targets."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock, patch
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from duebook.sources import jdbc, versioned
from duebook.sources.readers import SchemaError, read_source
from duebook.sources.schemas import DAY, ID, MONEY, TEXT, TIME, columns
from duebook.sources.scratch import materialize, scratch_path, scratch_scope
from duebook.sources.versioned import DailyTable, VersionedTable
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_same_rows,
    fail_on_read,
    create_dataframe,
    inject_failure,
)

DECLARED_SCHEMA = columns(applyid=ID, amount=MONEY, repaydate=TIME)
CODES_SCHEMA = columns(applyid=ID, applycd=TEXT)


def codes(spark, *pairs):
    return create_dataframe(
        spark, CODES_SCHEMA, [dict(zip(CODES_SCHEMA.names, pair)) for pair in pairs]
    )


def create_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    return session


@pytest.fixture
def target(spark):
    return jdbc.embedded_target(spark, f"codes_{uuid4().hex}")


def overwrite_and_read_codes(df, target):
    jdbc.replace_rows(df, target, "applyid", {"applycd": 2})
    return jdbc.read_jdbc(df.sparkSession, target, CODES_SCHEMA, "applyid").collect()


def test_reader_widens_narrow_types_and_ignores_extra_columns(spark, tmp_path):
    select_list = (
        "DATE '2020-01-02' AS repaydate, 1.5 AS amount, 'x' AS note, 7 AS APPLYID"
    )
    spark.sql(f"SELECT {select_list}").write.parquet(path := str(tmp_path / "source"))
    df = read_source(spark, path, DECLARED_SCHEMA)
    assert df.schema == DECLARED_SCHEMA
    assert df.collect() == [(7, Decimal("1.50"), datetime(2020, 1, 2))]


def test_reader_reports_all_missing_columns_and_type_mismatches(spark):
    spark.sql("SELECT '7' AS applyid, 1.234 AS amount").createOrReplaceTempView(
        "faulty"
    )
    with pytest.raises(
        SchemaError, match="applyid is string.*amount is dec.*repaydate is missing"
    ):
        read_source(spark, "faulty", DECLARED_SCHEMA)


def test_loose_reader_casts_strings_and_numbers(spark):
    source_df = spark.sql(
        "FROM VALUES (1, 0.1D + 0.2D, ' 2020-03-08 02:30:00.5'), (2, 7D, '2020-02-30') "
        "AS stored(applyid, AMOUNT, repaydate) SELECT *"
    )
    expected = [
        (1, Decimal("0.30"), datetime(2020, 3, 8, 2, 30, 0, 500_000)),
        (2, 7, None),
    ]
    assert (
        read_source(spark, source_df, DECLARED_SCHEMA, loose=True).collect() == expected
    )


def test_version_is_visible_only_after_commit_marker_is_written(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path / "a table"), CODES_SCHEMA, partition_by=["applyid"]
    )
    assert table.read().collect() == []
    table.commit(codes(spark, (1, "a")))
    with inject_failure(versioned, "touch", on_call=1):
        table.commit(codes(spark, (2, "b")))
    assert table.read().collect() == [(1, "a")]

    table.commit(codes(spark, (None, "c")))
    assert table.commit(codes(spark, (4, "d")), version=1).collect() == [(None, "c")]
    assert table.commit(codes(spark)).collect() == []
    assert_same_rows(table.read_all().collect(), [(1, "a"), (None, "c")])


def test_daily_partition_can_be_overwritten_with_empty_dataframe(spark, tmp_path):
    days = [date(2020, 1, 1), date(2020, 1, 2)]
    table = DailyTable(spark, str(tmp_path), columns(CODES_SCHEMA, day=DAY), "day")
    df = codes(spark, (1, "a")).withColumn("day", F.explode(F.lit(days)))
    with inject_failure(versioned, "touch", on_call=2):
        table.commit(df, days)
    assert list(table.folders()) == days[:1]

    table.commit(df, days)
    table.commit(df.limit(0), days[:1])
    assert table.read().collect() == [(1, "a", days[1])]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file(materialize_fn=materialize):
        return Path(
            materialize_fn(spark.range(1), "rows")
            .inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped = write_scratch_file()
    with scratch_scope(spark):
        outer = write_scratch_file()
        with scratch_scope(spark) as materialize_in_parent:
            inner = write_scratch_file()
            retained = write_scratch_file(materialize_in_parent)
        assert outer.exists() and retained.exists() and not inner.parent.exists()
    assert (
        unscoped.exists() and not outer.parent.exists() and not retained.parent.exists()
    )


def test_cluster_requires_shared_scratch_dir_and_external_database():
    assert scratch_path(create_cluster_session("hdfs:///shared/"), "x").startswith(
        "hdfs:///shared/due"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(create_cluster_session(None), "x")
    with pytest.raises(ValueError, match="configure a target"):
        jdbc.embedded_target(create_cluster_session(None), "x")


def test_overwrite_creates_target_and_deduplicates_retried_rows(spark, target):
    rows = [(2**40, "𠀀𠀀"), (2, None), (3, "a "), (4, "")]
    assert_same_rows(overwrite_and_read_codes(codes(spark, *rows, *rows), target), rows)
    assert overwrite_and_read_codes(codes(spark), target) == []


def test_target_is_unchanged_after_write_failure_or_key_violation(spark, target):
    overwrite_and_read_codes(codes(spark, (1, "a")), target)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        overwrite_and_read_codes(fail_on_read(codes(spark, (2, "b"))), target)
    with pytest.raises(Exception, match="duplicate key"):
        overwrite_and_read_codes(codes(spark, (2, "b"), (2, "c")), target)
    assert jdbc.read_jdbc(spark, target, CODES_SCHEMA, "applyid").collect() == [
        (1, "a")
    ]

    tables = spark.read.jdbc(target.url, "sys.systables")
    assert (
        tables.where(F.col("tablename").startswith(target.table.upper())).count() == 1
    )


def test_jdbc_preserves_wall_clock_time_regardless_of_jvm_timezone(spark, target):
    timezone_cls = spark._jvm.java.util.TimeZone
    schema = columns(applyid=ID, paid=TIME)
    paid_at = datetime(2020, 1, 11, 23, 30, 0, 1)
    original_timezone = timezone_cls.getDefault()
    df = create_dataframe(
        spark, schema, [{"applyid": 1, "paid": paid_at}, {"applyid": 2}]
    )
    timezone_cls.setDefault(timezone_cls.getTimeZone("Asia/Shanghai"))
    try:
        jdbc.replace_rows(df, target, "applyid", {})
        subquery = f"(SELECT applyid FROM {target.table} WHERE paid = TIMESTAMP('{paid_at}')) AS matches"
        assert spark.read.jdbc(target.url, subquery).collect() == [(1,)]
        assert_same_rows(
            jdbc.read_jdbc(spark, target, schema, "applyid").collect(), df.collect()
        )
    finally:
        timezone_cls.setDefault(original_timezone)


def test_overwrite_preserves_existing_columns_and_column_order(spark, target):
    with jdbc.connect(spark, target) as database:
        column_ddl = "serial INT GENERATED ALWAYS AS IDENTITY, applycd VARCHAR(4)"
        database.execute(
            f"CREATE TABLE {target.table} ({column_ddl}, applyid INT PRIMARY KEY)"
        )
    overwrite_and_read_codes(codes(spark, (7, "a")), target)
    overwrite_and_read_codes(codes(spark, (8, "b")), target)
    assert spark.read.jdbc(target.url, target.table).collect() == [(2, "b", 8)]


def test_keyless_write_preserves_types_and_source_duplicates_but_drops_retried_rows(
    spark, target
):
    repay_time = datetime(2020, 3, 8, 2, 30)
    original_stage = jdbc._stage
    populated_row = {"applyid": 1, "amount": Decimal("0.10"), "repaydate": repay_time}
    source_df = create_dataframe(spark, DECLARED_SCHEMA, [populated_row, {}] * 2)
    with patch.object(
        jdbc, "_stage", lambda df, staging: original_stage(df.union(df), staging)
    ):
        jdbc.write_jdbc(source_df, target.url, target.table, {})
    target_df = spark.read.jdbc(target.url, target.table)
    assert [dtype for _, dtype in target_df.dtypes] == [
        "bigint",
        "decimal(18,2)",
        "timestamp",
    ]
    assert_same_rows(
        jdbc.read_jdbc(spark, target, DECLARED_SCHEMA, "applyid").collect(),
        source_df.collect(),
    )


def test_repeated_overwrites_preserve_existing_primary_key(spark, target):
    with jdbc.connect(spark, target) as database:
        database.create_table(
            target.table, {"applyid": "INT", "applycd": "CHAR(1)"}, "applyid"
        )
    for rows in ([(1, "a"), (2, "b")], [(2, None)]):
        jdbc.write_jdbc(codes(spark, *rows), target.url, target.table, {})
    with pytest.raises(Exception, match="duplicate key"):
        jdbc.write_jdbc(codes(spark, (3, "c"), (3, "c")), target.url, target.table, {})
    assert jdbc.read_jdbc(spark, target, CODES_SCHEMA, "applyid").collect() == [
        (2, None)
    ]


def test_has_table_returns_false_for_missing_table_and_propagates_other_errors(
    spark, target
):
    with jdbc.connect(spark, target) as database:
        assert not database.has_table(target.table)
        with pytest.raises(Exception, match="Syntax error"):
            database.has_table("not a name")


def test_generates_mysql_statements():
    database = jdbc.Database(connection := Mock())
    types = jdbc._get_sql_column_types(
        columns(CODES_SCHEMA, note=TEXT, paid=TIME), {"applycd": 20}, "mysql"
    )
    database.create_table("report", types, "applyid")
    with patch.object(
        database, "columns", return_value={"applyid": "`applyid`", "paid": "`paid`"}
    ):
        database.copy_over(
            "staging", "report", ["paid"], {"paid": [types["paid"]]}, distinct=True
        )
    statements = [
        call.args[0]
        for call in connection.createStatement().executeUpdate.call_args_list
    ]
    assert statements == [
        "CREATE TABLE report (applyid BIGINT NOT NULL PRIMARY KEY, applycd VARCHAR(20), "
        "note TEXT, paid DATETIME(6))",
        "DELETE FROM report",
        "INSERT INTO report (`paid`) SELECT `paid` FROM (SELECT DISTINCT `applyid` AS `applyid`, "
        "CAST(`paid` AS DATETIME(6)) AS `paid` FROM staging) AS staged",
    ]
