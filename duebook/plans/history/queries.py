"""Historical queries that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from duebook.book import Book
from duebook.plans.history import cohorts, month_ends, spells
from duebook.settings import PINNED_SETTINGS, Settings


def month_end_delinquency(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Reconstruct each contract's point-in-time state at every past month end."""
    book = Book(spark, data_dir, settings)
    return month_ends.month_end_delinquency(
        book.instalments,
        settings.history_start,
        settings.last_month_end(),
        settings.rules,
    )


def roll_rates(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the monthly rates at which contracts move between aging buckets or settle."""
    instalments = Book(spark, data_dir, settings).instalments
    return month_ends.roll_rates(
        instalments, settings.history_start, settings.last_month_end()
    )


def payment_history_profile(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Build each contract's 24-month payment history for credit bureau reporting."""
    instalments = Book(spark, data_dir, settings).instalments
    return month_ends.payment_history_profile(instalments, settings.last_month_end())


def daily_arrears(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the daily overdue amount and overdue contract count over the portfolio's history."""
    instalments = Book(spark, data_dir, settings).instalments
    return spells.daily_arrears(instalments, settings.history_start, settings.run_day)


def arrears_roll_forward(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the monthly roll-forward of arrears, with newly overdue and cured amounts."""
    book = Book(spark, data_dir, settings)
    return spells.arrears_roll_forward(
        book.instalments, settings.history_start, settings.last_month_end()
    )


def delinquency_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return each contract's continuous periods in arrears and the gaps between them in days."""
    instalments = Book(spark, data_dir, settings).instalments
    return spells.delinquency_episodes(instalments, settings.run_day)


def vintage_curves(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the share of each monthly cohort that has ever been over 30 days past due, by age."""
    instalments = Book(spark, data_dir, settings).instalments
    return cohorts.vintage_curves(
        instalments, settings.history_start, settings.last_month_end()
    )


def first_payment_default(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the share of contracts that default on their first term, by funder and quarter."""
    book = Book(spark, data_dir, settings)
    return cohorts.first_payment_default(
        book.instalments, book.contracts, settings.run_day
    )


def cure_curve(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate the share of late terms still unpaid, by days past due."""
    return cohorts.cure_curve(
        Book(spark, data_dir, settings).instalments, settings.run_day
    )


def recovery_curves(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute cumulative recoveries of defaulted principal, by months since default."""
    book = Book(spark, data_dir, settings)
    return cohorts.recovery_curves(
        book.instalments,
        settings.history_start,
        settings.last_month_end(),
        settings.rules,
    )


def early_settlements(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Return contracts that were paid off ahead of schedule, with their prepaid principal."""
    return cohorts.early_settlements(
        Book(spark, data_dir, settings).instalments, settings.rules
    )
