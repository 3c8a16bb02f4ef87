"""Calendar arithmetic. Nothing here depends on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column | str) -> Column:
    """The first day of the day's month."""
    return F.trunc(day, "month")


def quarter_start(day: Column | str) -> Column:
    """The first day of the day's calendar quarter."""
    return F.trunc(day, "quarter")


def calendar_months_between(later: Column | str, earlier: Column | str) -> Column:
    """By how many calendar months `later` follows `earlier`, whatever the days of the month."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def count_months(first: date, last: date) -> int:
    """The number of calendar months from that of `first` to that of `last`, both included."""
    return max(0, (last.year - first.year) * 12 + last.month - first.month + 1)


def interval(length: timedelta) -> Column:
    """A length of time that can be added to a timestamp."""
    return F.expr(f"INTERVAL '{length.total_seconds():.6f}' SECOND")


def to_local_epoch_micros(column: str) -> Column:
    """A local time as the microseconds since 1970 began on the same clock."""
    return F.expr(
        f"(`{column}` - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND"
    )


def clamp(value: Column, lowest: int, highest: int) -> Column:
    """The value moved into the given range. Null stands for "never" and becomes `highest`."""
    return F.greatest(F.least(value, F.lit(highest)), F.lit(lowest))
