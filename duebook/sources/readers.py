"""Readers that validate each source against its declared schema.

A source is a DataFrame, a Parquet path (any string containing a slash) or a catalog table name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StructType,
)

from duebook.functions.text import parse_time
from duebook.sources import schemas

Source = DataFrame | str

# Map each declared type to the source types that can be cast to it losslessly.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def read_source(
    spark: SparkSession, source: Source, schema: StructType, *, loose: bool = False
) -> DataFrame:
    """Read and validate a source, returning only the columns in `schema`.

    The source schema is validated rather than overridden. Otherwise Spark would read a missing
    column as nulls, and a ledger without payment timestamps would appear entirely unpaid.

    Args:
        loose: Also cast strings to dates and timestamps (null if unparseable), timestamps to
            dates, any numeric type to amounts (rounded to cents), and integers to strings.
            Partition pruning still applies to filters on a cast partition column.
    """
    return read_source_with_extra_columns(spark, source, schema, loose=loose).select(
        schema.names
    )


def read_source_with_extra_columns(
    spark: SparkSession, source: Source, schema: StructType, *, loose: bool = False
) -> DataFrame:
    """Read a source like `read_source`, keeping any extra columns after the declared ones."""
    source_df = _load_source(spark, source)
    if loose:
        source_df = source_df.withColumns(
            _build_lenient_casts(source_df.schema, schema)
        )
    source_types = {field.name.lower(): field.dataType for field in source_df.schema}
    errors = []
    for field in schema:
        if field.name not in source_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(source_types[field.name], field.dataType):
            actual = source_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    extra_fields = [
        field for field in source_df.schema if field.name.lower() not in schema.names
    ]
    return source_df.to(StructType([*schema, *extra_fields]))


def read_contracts(
    spark: SparkSession, source: Source, *, loose: bool = False
) -> DataFrame:
    """Read the contract columns that determine which contracts a snapshot includes."""
    return read_source(
        spark, source, schemas.drop_fields(schemas.CONTRACTS, "remark"), loose=loose
    )


def read_schedule(
    spark: SparkSession, source: Source, *, loose: bool = False
) -> DataFrame:
    """Read the in-house ledger columns required to compute the measures."""
    required_schema = schemas.drop_fields(schemas.LEDGER, "chargeid", "applycd")
    return read_source(spark, source, required_schema, loose=loose)


def read_partner_plan(
    spark: SparkSession, source: Source, *, loose: bool = False
) -> DataFrame:
    """Read the partner bank's contract-level header records."""
    return read_source(spark, source, schemas.PARTNER_PLAN, loose=loose)


def read_partner_terms(
    spark: SparkSession, source: Source, *, loose: bool = False
) -> DataFrame:
    """Read the partner bank's balances per contract and term."""
    return read_source(spark, source, schemas.PARTNER_TERMS, loose=loose)


def _load_source(spark: SparkSession, source: Source) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def _build_lenient_casts(
    source_schema: StructType, schema: StructType
) -> dict[str, Column]:
    casts = {}
    for field in source_schema:
        if (name := field.name.lower()) not in schema.names:
            continue
        actual = field.dataType
        expected = schema[name].dataType
        if actual == schemas.TEXT and expected in (schemas.DAY, schemas.TIME):
            casts[name] = parse_time(F.col(name)).cast(expected)
        elif (
            (expected == schemas.DAY and actual.typeName().startswith("timestamp"))
            or (expected == schemas.MONEY and isinstance(actual, NumericType))
            or (expected == schemas.TEXT and isinstance(actual, IntegralType))
        ):
            casts[name] = F.col(name).cast(expected)
    return casts


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        integer_digits_fit = (
            actual.precision - actual.scale <= expected.precision - expected.scale
        )
        return integer_digits_fit and actual.scale <= expected.scale
    compatible_types = _COMPATIBLE_TYPES.get(expected.simpleString(), ())
    return actual == expected or actual.simpleString() in compatible_types
