"""Modelling jobs that train on a folder of source tables.

Scores and scorecard evidence use the latest month end whose outcome window has closed by the run
day, so they can be backtested. To score a later date, set `scoring_day`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from duebook.book import Book
from duebook.plans.history.queries import roll_rates
from duebook.plans.models import credit_loss, scorecard, scores, segments, transitions
from duebook.plans.models.behaviour import CURE_DAYS, PREDICTION_HORIZON_DAYS
from duebook.settings import PINNED_SETTINGS, Settings


def default_risk_scores(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Predict each performing contract's probability of exceeding 30 days overdue within 90 days."""
    scoring_day = settings.scoring_day or settings.last_month_end(
        PREDICTION_HORIZON_DAYS
    )
    instalments = Book(spark, data_dir, settings).instalments
    return scores.default_risk_scores(
        instalments, scoring_day, settings.training_cutoffs
    )


def cure_scores(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Predict each overdue contract's probability of curing within 30 days."""
    scoring_day = settings.scoring_day or settings.last_month_end(CURE_DAYS)
    instalments = Book(spark, data_dir, settings).instalments
    return scores.cure_scores(instalments, scoring_day, settings.training_cutoffs)


def collections_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Predict the share of each contract's amount due that will be collected in the next 90 days."""
    scoring_day = settings.scoring_day or settings.last_month_end(
        PREDICTION_HORIZON_DAYS
    )
    instalments = Book(spark, data_dir, settings).instalments
    n_available_cutoffs = max(
        0, (scoring_day - settings.history_start).days // PREDICTION_HORIZON_DAYS
    )
    return scores.collections_forecast(instalments, scoring_day, n_available_cutoffs)


def scorecard_evidence(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the weight of evidence and information value of payment behaviour features."""
    instalments = Book(spark, data_dir, settings).instalments
    return scorecard.scorecard_evidence(
        instalments, settings.last_month_end(PREDICTION_HORIZON_DAYS)
    )


def score_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Backtest the default risk scores against observed outcomes, by risk grade."""
    scored = default_risk_scores(spark, data_dir, replace(settings, scoring_day=None))
    return scorecard.score_backtest(scored)


def repayment_segments(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Cluster contracts into five payment behaviour segments."""
    instalments = Book(spark, data_dir, settings).instalments
    return segments.repayment_segments(instalments, settings.run_day)


def lifetime_default_rates(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate each delinquency bucket's cumulative and lifetime default probabilities."""
    return transitions.lifetime_default_rates(roll_rates(spark, data_dir, settings))


def expected_credit_loss(
    spark: SparkSession, data_dir: str, settings: Settings = PINNED_SETTINGS
) -> DataFrame:
    """Compute the loss provision for each in-house and partner contract at the latest month end."""
    return credit_loss.compute_book_credit_loss(
        Book(spark, data_dir, settings), settings.last_month_end()
    )
