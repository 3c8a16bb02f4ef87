"""Load raw exports into catalog tables and profile the stored data.

The tables are external. Each load writes to a new directory and points the catalog at it, so loads
are idempotent and never modify the files of an earlier load.
"""

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.book import Book
from duebook.functions.dates import to_local_epoch_micros
from duebook.functions.money import to_cents
from duebook.sources.readers import read_source_with_extra_columns
from duebook.sources.schemas import DAY, ID, MONEY, NUMBER, TABLES, TIME

log = logging.getLogger(__name__)

EXPORTS = ("contracts", "repay_schedule", "partner_plan", "partner_terms")

_DAY_PARTITION_COLUMNS = {"contracts": "dt"}
_NUMERIC_CONVERTERS = {
    ID: F.col,
    NUMBER: F.col,
    MONEY: to_cents,
    DAY: F.unix_date,
    TIME: to_local_epoch_micros,
}


def load_source_tables(
    book: Book, database: str, base_path: str
) -> dict[str, DataFrame]:
    """Load the four source exports into tables in `database`, and return them keyed by name.

    All exports are validated against their declared schemas before any is written, and all writes
    finish before the catalog is updated. Extra columns are preserved. The contract register is
    partitioned by day.
    """
    spark = book.spark
    exports = {
        name: read_source_with_extra_columns(spark, book.source(name), TABLES[name])
        for name in EXPORTS
    }
    tables = {name: f"{database}.{name}" for name in EXPORTS}
    for table in filter(spark.catalog.tableExists, tables.values()):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table, so replacing it would destroy it"
            )

    locations = {name: _new_table_path(base_path, name) for name in EXPORTS}
    for name, df in exports.items():
        partition_column = _DAY_PARTITION_COLUMNS.get(name)
        output_df = df.hint("rebalance", partition_column) if partition_column else df
        output_df.write.parquet(locations[name], partitionBy=partition_column)

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(base_path)}"
    )
    for name, df in exports.items():
        _register_table(
            df, tables[name], locations[name], _DAY_PARTITION_COLUMNS.get(name)
        )
    log.info("Loaded %s", ", ".join(tables.values()))
    return {name: spark.table(table) for name, table in tables.items()}


def overwrite_register_partition(
    contracts: DataFrame, day: date, database: str, base_path: str
) -> None:
    """Add or overwrite one daily partition of the contract register, leaving the others unchanged."""
    spark = contracts.sparkSession
    table = f"{database}.contracts"
    location = _new_table_path(base_path, "days")
    partition_df = contracts.where(F.col("dt") == day).to(spark.table(table).schema)
    partition_df.drop("dt").write.parquet(location)
    partition_spec = f"PARTITION (dt = '{day}')"
    spark.sql(
        f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_spec} LOCATION {_quote_sql_string(location)}"
    )
    spark.sql(
        f"ALTER TABLE {table} {partition_spec} SET LOCATION {_quote_sql_string(location)}"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of every table.

    Each column is scanned separately, and Parquet column pruning avoids reading any data twice.
    Multiple distinct counts in one aggregation would instead duplicate each row once per column.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    column_dfs = [
        _select_column_values(tables[table], name, i)
        for i, (table, name) in enumerate(columns)
    ]
    is_null = F.isnull("number") & F.isnull("text")
    counts = (
        reduce(DataFrame.union, column_dfs)
        .groupBy("position", "number", "text")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_null, F.col("count"))).alias("n_null"),
            F.count_if(~is_null).alias("n_distinct"),
        )
    )
    column_lookup = counts.sparkSession.tvf.posexplode(
        F.lit([list(column) for column in columns])
    )
    column_lookup = column_lookup.selectExpr(
        "pos AS position", "col[0] AS table_name", "col[1] AS column_name"
    )
    return column_lookup.join(counts, "position", "left").drop("position").fillna(0)


def _register_table(
    df: DataFrame, table: str, location: str, partition_column: str | None
) -> None:
    """Create or replace an external table over the files at `location`, using the schema of `df`."""
    spark = df.sparkSession
    definition = f"{table} ({df.schema.toDDL()}) USING parquet LOCATION {_quote_sql_string(location)}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if partition_column:
        spark.sql(f"CREATE TABLE {definition} PARTITIONED BY ({partition_column})")
        spark.catalog.recoverPartitions(table)
    else:
        spark.sql(f"CREATE TABLE {definition}")


def _select_column_values(df: DataFrame, column_name: str, position: int) -> DataFrame:
    """Select a column as `number` if its type allows, otherwise as `text`, tagged with `position`."""
    renamed_df = df.toDF(
        *("value" if name == column_name else "other" for name in df.columns)
    )
    converter = _NUMERIC_CONVERTERS.get(df.schema[column_name].dataType)
    number, text = (
        (converter("value"), F.lit(None))
        if converter
        else (F.lit(None), F.col("value"))
    )
    values_df = renamed_df.select(
        F.lit(position), number.cast("long"), text.cast("string")
    )
    return values_df.toDF("position", "number", "text")


def _new_table_path(base_path: str, name: str) -> str:
    return f"{base_path}/{name}/{uuid4().hex}"


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
