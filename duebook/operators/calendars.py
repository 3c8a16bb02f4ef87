"""Daily and monthly time series, whose size is bounded by the date range, not the data volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.functions.dates import count_months, calendar_months_between


def fill_missing_days(
    metrics: DataFrame, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per day in the inclusive date range, filling missing days with zeros."""
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return _fill_calendar_gaps(
        metrics, date_col, day, max(0, (end_date - start_date).days + 1)
    )


def fill_missing_months(
    metrics: DataFrame, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per month, keyed by its first day, filling missing months with zeros."""
    month = F.add_months(F.lit(start_date.replace(day=1)), F.col("id").cast("int"))
    return _fill_calendar_gaps(
        metrics, date_col, month, count_months(start_date, end_date)
    )


def explode_cohort_ages(cohort_month_col: str, end_date: date) -> Column:
    """Generate one row per cohort age in months, from 0 through the month of `end_date`."""
    return F.explode(
        F.sequence(F.lit(0), calendar_months_between(F.lit(end_date), cohort_month_col))
    )


def cumulative_window(period: Column | str, *by: str) -> WindowSpec:
    """Return a window up to the current row. Use only on rows already aggregated per period."""
    window = Window.partitionBy(*by).orderBy(period)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _fill_calendar_gaps(
    metrics: DataFrame, date_col: str, period: Column, n_periods: int
) -> DataFrame:
    calendar = metrics.sparkSession.range(n_periods, numPartitions=1).select(
        period.alias(date_col)
    )
    return calendar.join(metrics, date_col, "left").fillna(0)
