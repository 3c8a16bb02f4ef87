"""Weight-of-evidence analysis and backtesting for a behavioural scorecard."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.money import safe_divide
from duebook.operators.calendars import cumulative_window
from duebook.plans.models.behaviour import is_performing, compute_payment_behaviour

TOP_BAND = 5

# Minimum score of each risk grade, ordered from lowest to highest risk.
GRADE_FLOORS = (0.0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5)

# Added to every count to keep the weight of evidence finite for bands with only one outcome.
_SMOOTHING = 0.5


def scorecard_evidence(instalments: DataFrame, cutoff: date) -> DataFrame:
    """Compute each feature's per-band weight of evidence and information value for `went_bad`."""
    top_band = F.lit(TOP_BAND)
    bands = {
        "overduedays": F.ceil(F.col("overduedays") / 10),
        "late_terms": F.least("late_terms", top_band),
        "age": F.least(F.floor(F.col("age_days") / 180), top_band),
    }
    counts = (
        compute_payment_behaviour(instalments, [cutoff])
        .where(is_performing())
        .select(
            "went_bad",
            *[band.cast("int").alias(feature) for feature, band in bands.items()]
        )
        .unpivot("went_bad", list(bands), "trait", "band")
        .groupBy("trait", "band")
        .agg(
            F.count_if(~F.col("went_bad")).alias("n_good"),
            F.count_if("went_bad").alias("n_bad"),
        )
    )

    feature_window = Window.partitionBy("trait")

    def smoothed_share(count_column: str) -> Column:
        smoothed_count = F.col(count_column) + _SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(feature_window)

    good_share = smoothed_share("n_good")
    bad_share = smoothed_share("n_bad")
    return (
        counts.withColumns(
            {"woe": F.log(good_share / bad_share), "gap": good_share - bad_share}
        )
        .withColumn(
            "information_value", F.sum(F.col("gap") * F.col("woe")).over(feature_window)
        )
        .drop("gap")
    )


def score_backtest(scores: DataFrame) -> DataFrame:
    """Compare the mean `score` with the observed `went_bad` rate for each risk grade.

    `share_flagged` and `share_caught` are the shares of all contracts and of all bad contracts in
    this grade or worse, i.e. the flag rate and recall of a score threshold at this grade.
    """
    floor_cases = [
        F.when(F.col("score") >= floor, floor) for floor in reversed(GRADE_FLOORS)
    ]
    grade_stats = scores.groupBy(F.coalesce(*floor_cases).alias("grade_floor")).agg(
        F.count("*").alias("n_contracts"),
        F.count_if("went_bad").alias("n_bad"),
        F.avg("score").alias("mean_score"),
    )
    running_window = cumulative_window(F.desc("grade_floor"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_shares = {
        name: safe_divide(
            F.sum(count_column).over(running_window),
            F.sum(count_column).over(total_window),
        )
        for name, count_column in (
            ("share_flagged", "n_contracts"),
            ("share_caught", "n_bad"),
        )
    }
    return grade_stats.withColumns(
        {"bad_rate": safe_divide("n_bad", "n_contracts"), **cumulative_shares}
    )
