"""Ledger normalization. All measures are defined on the normalized schema.

A normalized ledger is called `charges` throughout the library. It replaces `repaydate` and
`realpaiddate` with `due_day`, `paid_day` and `paid_time`, and stores `repaymonth` as a string.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from duebook.functions.charges import has_type, in_regular_term
from duebook.functions.text import parse_time
from duebook.rules import DEFAULT_RULES, Rules

_TIMESTAMP_COLUMNS = ("repaydate", "realpaiddate")


def normalize_schedule(schedule: DataFrame) -> DataFrame:
    """Normalize a ledger's date columns and billing month, preserving all other columns.

    Date columns may be dates, timestamps or strings, and the billing month a string or a number.
    Unparseable timestamps become null, so a charge with a malformed payment time counts as unpaid.
    """
    due_time, paid_time = (
        _to_timestamp_ntz(schedule, name) for name in _TIMESTAMP_COLUMNS
    )
    return schedule.select(
        *[
            name
            for name in schedule.columns
            if name not in (*_TIMESTAMP_COLUMNS, "repaymonth")
        ],
        due_time.cast("date").alias("due_day"),
        paid_time.cast("date").alias("paid_day"),
        paid_time.alias("paid_time"),
        F.col("repaymonth").cast("string"),
    )


def normalize_text_ledger(schedule: DataFrame) -> DataFrame:
    """Normalize a ledger and set `unreadable` where a non-null timestamp fails to parse."""
    due_parse_failed, paid_parse_failed = (
        F.isnotnull(name) & F.isnull(_to_timestamp_ntz(schedule, name))
        for name in _TIMESTAMP_COLUMNS
    )
    charges = normalize_schedule(
        schedule.withColumn("unreadable", due_parse_failed | paid_parse_failed)
    )
    return charges.select(*charges.drop("unreadable").columns, "unreadable")


def filter_scheduled_instalments(
    charges: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return principal, interest and balloon charges with a contract, regular term and due date."""
    is_scheduled = F.isnotnull("applyid") & in_regular_term() & F.isnotnull("due_day")
    return charges.where(has_type(rules.instalment) & is_scheduled)


def charges_as_of(charges: DataFrame, as_of_date: date) -> DataFrame:
    """Return the charges with payments made after `as_of_date` set to null."""
    paid_by_cutoff = F.col("paid_day") <= as_of_date
    return charges.withColumns(
        {n: F.when(paid_by_cutoff, F.col(n)) for n in ("paid_day", "paid_time")}
    )


def _to_timestamp_ntz(schedule: DataFrame, column_name: str) -> Column:
    if isinstance(schedule.schema[column_name].dataType, StringType):
        return parse_time(F.col(column_name))
    return F.col(column_name).cast("timestamp_ntz")
