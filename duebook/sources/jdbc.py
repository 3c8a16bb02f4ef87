"""Read and write JDBC target tables. The JDBC driver jar must be on Spark's classpath."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from duebook.sources.scratch import materialize, is_local_mode, scratch_scope

# Each partition opens a connection, and the database accepts only a few regardless of cluster size.
_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}

# Map Spark types to standard SQL types where the names differ, with overrides for MySQL.
_SQL_TYPES = {
    "int": "INTEGER",
    "tinyint": "SMALLINT",
    "double": "DOUBLE PRECISION",
    "string": "VARCHAR(32672)",
    "timestamp_ntz": "TIMESTAMP",
}
_MYSQL_TYPES = _SQL_TYPES | {
    "tinyint": "TINYINT",
    "string": "TEXT",
    "timestamp_ntz": "DATETIME(6)",
}

# "Table not found" SQLSTATE codes for MySQL/MariaDB, PostgreSQL and Derby, respectively.
_TABLE_NOT_FOUND_SQLSTATES = ("42S02", "42P01", "42X05")

_ROW_NUMBER_COLUMN = "staged_row"


@dataclass(frozen=True)
class JdbcTarget:
    """A database table and its connection settings. `options` are passed to Spark's JDBC source."""

    url: str
    table: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str | int] = field(default_factory=dict)

    @property
    def dialect(self) -> str:
        """The database dialect, parsed from the JDBC URL."""
        return self.url.split(":")[1]

    @property
    def properties(self) -> dict[str, str]:
        """The credentials and options as JDBC connection properties."""
        properties = {**self.options, "user": self.user, "password": self.password}
        return {
            name: str(value) for name, value in properties.items() if value is not None
        }

    def beside(self, suffix: str) -> "JdbcTarget":
        """Return a target in the same database with `suffix` appended to the table name."""
        return replace(self, table=f"{self.table}_{suffix}")


def embedded_target(spark: SparkSession, table: str) -> JdbcTarget:
    """Return a target in the in-memory Derby database bundled with Spark, for local trial runs."""
    if not is_local_mode(spark):
        raise ValueError(
            "executors cannot reach an embedded database: configure a target"
        )
    return JdbcTarget("jdbc:derby:memory:duebook;create=true", table)


def read_jdbc(
    spark: SparkSession, target: JdbcTarget, schema: StructType, key: str
) -> DataFrame:
    """Read the target in parallel, range-partitioned on the numeric `key`, and cast to `schema`."""
    with connect(spark, target) as database:
        lower_bound, upper_bound = database.value_range(target.table, key)
    partition_options = {
        "partitionColumn": key,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
    }
    custom_schema = ", ".join(
        f"{name} STRING" for name in _get_timestamp_ntz_columns(schema)
    )
    properties = {
        **_DEFAULT_OPTIONS,
        **partition_options,
        "customSchema": custom_schema,
        **target.properties,
    }
    raw_df = spark.read.jdbc(target.url, target.table, properties=properties)
    return raw_df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def write_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    varchar_lengths: Mapping[str, int] | None = None,
) -> None:
    """Overwrite a table like `replace_rows`, but keep duplicates. A new table has no primary key.

    Each row first gets a unique ID to distinguish input duplicates from those due to task retries.
    """
    target = JdbcTarget(url, table, options=properties)
    column_types = _get_sql_column_types(
        rows.schema, varchar_lengths or {}, target.dialect
    )
    with scratch_scope(rows.sparkSession):
        numbered_df = rows.withColumn(
            _ROW_NUMBER_COLUMN, F.monotonically_increasing_id()
        )
        _stage_and_replace(
            materialize(numbered_df, "rows"),
            _ROW_NUMBER_COLUMN,
            target,
            column_types,
            primary_key=None,
        )


def replace_rows(
    rows: DataFrame, target: JdbcTarget, key: str, varchar_lengths: Mapping[str, int]
) -> None:
    """Replace all rows of a keyed table in one transaction, creating the table if needed.

    Executors write to a staging table with no primary key, so task retries cannot violate a
    constraint. The database then deduplicates the rows and copies them to the target atomically.
    The target keeps its definition, indexes and any extra columns.
    `varchar_lengths` sets the lengths, in characters, of the string columns in a new table.
    """
    _stage_and_replace(
        rows,
        key,
        target,
        _get_sql_column_types(rows.schema, varchar_lengths, target.dialect),
        key,
    )


def _stage_and_replace(
    rows: DataFrame,
    unique_column: str,
    target: JdbcTarget,
    column_types: Mapping[str, str],
    primary_key: str | None,
) -> None:
    # Spark writes strings to Derby as CLOBs, which cannot be compared or cast to timestamps.
    varchar_cast = [_SQL_TYPES["string"]] if target.dialect == "derby" else []
    casts = {
        name: varchar_cast if dtype == "string" else [] for name, dtype in rows.dtypes
    }
    casts |= {
        name: [*varchar_cast, column_types[name]]
        for name in _get_timestamp_ntz_columns(rows.schema)
    }
    staging = target.beside(uuid4().hex[:8])
    try:
        _stage(rows, staging)
        with connect(rows.sparkSession, target) as database:
            if not database.has_table(target.table):
                database.create_table(target.table, column_types, primary_key)
            has_duplicates = database.has_repeats(staging.table, unique_column)
            database.copy_over(
                staging.table,
                target.table,
                list(column_types),
                casts,
                distinct=has_duplicates,
            )
    finally:
        with connect(rows.sparkSession, target) as database:
            if database.has_table(staging.table):
                database.execute(f"DROP TABLE {staging.table}")


def _stage(rows: DataFrame, staging: JdbcTarget) -> None:
    string_casts = {
        name: F.col(name).cast("string")
        for name in _get_timestamp_ntz_columns(rows.schema)
    }
    properties = {**_DEFAULT_OPTIONS, **staging.properties}
    rows.withColumns(string_casts).write.jdbc(
        staging.url, staging.table, properties=properties
    )


def _get_timestamp_ntz_columns(schema: StructType) -> list[str]:
    """Return columns to transfer as strings, so Spark won't shift them by the JVM's UTC offset."""
    return [
        column.name
        for column in schema
        if isinstance(column.dataType, TimestampNTZType)
    ]


def _get_sql_column_types(
    schema: StructType, varchar_lengths: Mapping[str, int], dialect: str
) -> dict[str, str]:
    type_mapping = _MYSQL_TYPES if dialect in ("mysql", "mariadb") else _SQL_TYPES
    # Derby measures string length in UTF-16 code units, and one character may need two.
    units_per_char = 2 if dialect == "derby" else 1
    varchar_types = {
        name: f"VARCHAR({length * units_per_char})"
        for name, length in varchar_lengths.items()
    }
    spark_types = {column.name: column.dataType.simpleString() for column in schema}
    return {
        name: varchar_types.get(name) or type_mapping.get(dtype, dtype.upper())
        for name, dtype in spark_types.items()
    }


class Database:
    """Runs SQL that Spark's JDBC source cannot issue. No table rows pass through the driver."""

    def __init__(self, connection: JavaObject):
        self.connection = connection

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        try:
            with closing(self.connection.createStatement()) as cursor:
                for statement in statements:
                    cursor.executeUpdate(statement)
            self.connection.commit()
        except BaseException:
            self.connection.rollback()
            raise

    def columns(self, table: str) -> dict[str, str]:
        """Map each lowercase column name to its quoted identifier in the database."""
        quote = self.connection.getMetaData().getIdentifierQuoteString()
        with self._query(f"SELECT * FROM {table} WHERE 1 = 0") as result:
            metadata = result.getMetaData()
            names = [
                metadata.getColumnName(i + 1) for i in range(metadata.getColumnCount())
            ]
        return {name.lower(): f"{quote}{name}{quote}" for name in names}

    def value_range(self, table: str, column_name: str) -> tuple[int, int]:
        """Return the min and max of a numeric column, or (0, 0) if it has no non-null values."""
        column = self.columns(table)[column_name]
        with self._query(f"SELECT MIN({column}), MAX({column}) FROM {table}") as result:
            result.next()
            return result.getLong(1), result.getLong(2)

    def has_repeats(self, table: str, column_name: str) -> bool:
        """Return whether a column contains duplicates or nulls."""
        column = self.columns(table)[column_name]
        with self._query(
            f"SELECT COUNT(*) - COUNT(DISTINCT {column}) FROM {table}"
        ) as result:
            result.next()
            return result.getLong(1) > 0

    def has_table(self, table: str) -> bool:
        """Return whether the table exists. Errors other than "table not found" are re-raised."""
        try:
            return bool(self.columns(table))
        except Py4JJavaError as error:
            cause = error.java_exception
            if (
                "getSQLState" in dir(cause)
                and cause.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES
            ):
                return False
            raise

    def create_table(
        self, table: str, column_types: Mapping[str, str], key: str | None
    ) -> None:
        """Create a table, using `key` as the primary key if given."""
        definitions = [
            (
                f"{name} {sql_type} NOT NULL PRIMARY KEY"
                if name == key
                else f"{name} {sql_type}"
            )
            for name, sql_type in column_types.items()
        ]
        self.execute(f"CREATE TABLE {table} ({', '.join(definitions)})")

    def copy_over(
        self,
        source: str,
        table: str,
        column_names: Sequence[str],
        casts: Mapping[str, Sequence[str]],
        *,
        distinct: bool,
    ) -> None:
        """Overwrite `table` with the given columns of `source`, applying each column's `casts`."""
        source_columns = self.columns(source)
        target_columns = self.columns(table)
        column_names = [name.lower() for name in column_names]
        if missing := [name for name in column_names if name not in target_columns]:
            raise ValueError(f"{table} lacks the columns {', '.join(missing)}")
        select_exprs = dict(source_columns)
        for name, sql_types in casts.items():
            for sql_type in sql_types:
                select_exprs[name.lower()] = (
                    f"CAST({select_exprs[name.lower()]} AS {sql_type})"
                )
        if distinct:
            aliased_exprs = ", ".join(
                f"{select_exprs[name]} AS {source_columns[name]}"
                for name in source_columns
            )
            source, select_exprs = (
                f"(SELECT DISTINCT {aliased_exprs} FROM {source}) AS staged",
                source_columns,
            )
        insert_list, select_list = (
            ", ".join(mapping[name] for name in column_names)
            for mapping in (target_columns, select_exprs)
        )
        self.execute(
            f"DELETE FROM {table}",
            f"INSERT INTO {table} ({insert_list}) SELECT {select_list} FROM {source}",
        )

    @contextmanager
    def _query(self, statement: str) -> Iterator[JavaObject]:
        try:
            with closing(self.connection.createStatement()) as cursor:
                yield cursor.executeQuery(statement)
        finally:
            self.connection.rollback()


@contextmanager
def connect(spark: SparkSession, target: JdbcTarget) -> Iterator[Database]:
    """Open a connection to the target database for statements other than bulk reads and writes."""
    java = spark._jvm.java
    properties = java.util.Properties()
    for name, value in target.properties.items():
        properties.setProperty(name, value)
    with closing(
        java.sql.DriverManager.getConnection(target.url, properties)
    ) as connection:
        connection.setAutoCommit(False)
        yield Database(connection)
