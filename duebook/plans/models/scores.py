"""Scores from logistic regression on payment behaviour.

Each model is trained on `n_cutoffs` earlier days, one outcome period apart, so that their outcomes
were complete by the scoring day. The actual outcome is returned beside each score, for back-testing
once it is complete too.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.aging import (
    DELINQUENCY_THRESHOLD_DAYS,
    BUCKET_LIMITS,
    DEFAULT_THRESHOLD_DAYS,
)
from duebook.functions.money import coalesce_zero, safe_divide
from duebook.plans.models.behaviour import (
    CURE_DAYS,
    PREDICTION_HORIZON_DAYS,
    is_performing,
    compute_payment_behaviour,
)
from duebook.sources.scratch import materialize, scratch_scope

_RIDGE_PENALTY = 0.003


def default_risk_scores(instalments: DataFrame, day: date, n_cutoffs: int) -> DataFrame:
    """Each performing contract's chance of going more than 30 days overdue within 90 days."""
    cutoffs = _get_cutoff_dates(day, PREDICTION_HORIZON_DAYS, n_cutoffs)
    went_bad = F.col("went_bad").cast("double")
    return _train_and_score(
        instalments, cutoffs, is_performing(), went_bad, ["went_bad"]
    )


def cure_scores(instalments: DataFrame, day: date, n_cutoffs: int) -> DataFrame:
    """The chance that a contract 1 to 90 days overdue pays all its arrears within 30 days."""
    cutoffs = _get_cutoff_dates(day, CURE_DAYS, n_cutoffs)
    cured = F.col("cured").cast("double")
    overdue = F.col("overduedays").between(1, DEFAULT_THRESHOLD_DAYS)
    return _train_and_score(
        instalments, cutoffs, overdue, cured, ["overduedays", "cured"]
    )


def collections_forecast(
    instalments: DataFrame, day: date, n_cutoffs: int
) -> DataFrame:
    """The share of each contract's arrears and coming dues expected within 90 days."""
    cutoffs = _get_cutoff_dates(day, PREDICTION_HORIZON_DAYS, n_cutoffs)
    share = safe_divide("collected", "owed")
    scored = _train_and_score(
        instalments, cutoffs, F.col("owed") > 0, share, ["owed", "collected"]
    )
    return scored.withColumnRenamed("score", "predicted_share")


def _get_cutoff_dates(day: date, horizon_days: int, n_earlier: int) -> list[date]:
    return [day - timedelta(days=horizon_days * back) for back in range(n_earlier + 1)]


def _train_and_score(
    instalments: DataFrame,
    cutoffs: Sequence[date],
    population: Column,
    target: Column,
    shown: Sequence[str],
) -> DataFrame:
    """Learn a `target` between 0 and 1, and estimate it for the latest cutoff as `score`."""
    features = {
        name: value.cast("double") for name, value in _feature_columns().items()
    }
    is_past = F.col("cutoff") < max(cutoffs)
    with scratch_scope(instalments.sparkSession) as keep:
        examples = materialize(
            compute_payment_behaviour(instalments, cutoffs)
            .where(population)
            .withColumns({"target": target, **features})
            .select("applyid", "cutoff", *shown, "target", *features),
            "examples",
        )
        score = _fit_model(examples.where(is_past), list(features)).alias("score")
        return keep(examples.where(~is_past).select("applyid", *shown, score), "scores")


def _feature_columns() -> dict[str, Column]:
    """The traits of `payment_behaviour` in forms that suit a linear model."""
    days = F.col("overduedays")
    spans = ("overduedays", "days_since_payment", "worst_delay")
    shares = ("can_go_bad", "late_share", "week_late_share")
    delays = (
        "log_delay",
        "log_delay_half_year",
        "log_delay_quarter",
        "log_delay_month",
    )
    return {
        **{f"beyond_{limit}_days": days > limit for limit in BUCKET_LIMITS.values()},
        "way_to_bad": F.least(days / DELINQUENCY_THRESHOLD_DAYS, F.lit(1.0)),
        **{f"log_{name}": F.log1p(F.least(name, F.lit(365))) for name in spans},
        "log_age": F.log1p("age_days"),
        **{name: F.col(name) for name in shares + delays},
    }


def _fit_model(training: DataFrame, features: Sequence[str]) -> Column:
    """The fitted model as an expression over the `features`, which scores without leaving SQL."""
    n_examples, n_positive, *varies = training.agg(
        F.count("*"),
        coalesce_zero(F.sum("target")),
        *[F.min(name) < F.max(name) for name in features],
    ).first()
    telling = list(compress(features, varies))
    if not (telling and 0 < n_positive < n_examples):
        # With nothing to tell apart, use Laplace's estimate of the base rate.
        return F.lit((n_positive + 1) / (n_examples + 2))

    # Unlike LogisticRegression, this takes shares as targets and needs only a handful of passes.
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol="target", regParam=_RIDGE_PENALTY
    )
    model = estimator.fit(
        training.withColumn("features", array_to_vector(F.array(telling)))
    )
    terms = [
        F.col(name) * float(slope) for name, slope in zip(telling, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
