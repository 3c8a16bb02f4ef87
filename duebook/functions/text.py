"""Strict parsing of exported text. Malformed values become null instead of failing the job.

Spark's built-in casts are lenient: they accept `2019` as a date and `1e3` as an amount. Values are
therefore checked against a regex first, so the cast only has to reject dates such as 30 February.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.money import AMOUNT_TYPE

_DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"


def parse_day(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd format."""
    return _parse(text, _DAY_PATTERN, "date")


def parse_time(text: Column) -> Column:
    """Parse a yyyy-MM-dd[ HH:mm:ss[.ffffff]] local timestamp. The time defaults to midnight."""
    return _parse(text, f"{_DAY_PATTERN}( {_TIME_OF_DAY_PATTERN})?", "timestamp_ntz")


def parse_amount(text: Column) -> Column:
    """Parse an amount with an optional minus sign and at most two decimal places."""
    return _parse(text, _AMOUNT_PATTERN, AMOUNT_TYPE)


def parse_id(text: Column) -> Column:
    """Parse an ID of up to 18 digits."""
    return _parse(text, "[0-9]{1,18}", "bigint")


def parse_count(text: Column) -> Column:
    """Parse a non-negative integer of up to 9 digits."""
    return _parse(text, "[0-9]{1,9}", "int")


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(rf"\A{pattern}\z"), trimmed.try_cast(data_type))
