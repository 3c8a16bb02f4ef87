"""Point-in-time payment behaviour features and outcome labels for each contract.

Features exclude payments made after the cutoff date. Labels look ahead a fixed number of days, so
to avoid leakage, training cutoffs must precede the scoring date by at least that horizon.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.aging import DELINQUENCY_THRESHOLD_DAYS, DEFAULT_THRESHOLD_DAYS
from duebook.functions.charges import first_day_exceeding_dpd, is_open_on
from duebook.functions.dates import clamp
from duebook.functions.money import coalesce_zero, to_cents, sum_cents

# Label horizons: the first applies to `went_bad`, `owed` and `collected`, the second to `cured`.
PREDICTION_HORIZON_DAYS = 90
CURE_DAYS = 30


def compute_payment_behaviour(
    instalments: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute features and labels per `cutoff` for each contract with an instalment due by then.

    All cutoffs share one scan of the ledger. Spark prunes any columns that are not used.
    """
    return (
        instalments.withColumn("cents", to_cents("amount"))
        .withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumns(
            {
                "is_open": is_open_on(F.col("cutoff")),
                "days_ago": F.datediff("cutoff", "due_day"),
                "delay": days_late_as_of(F.col("cutoff")),
            }
        )
        .groupBy("applyid", "cutoff")
        .agg(
            *[
                expr.alias(name)
                for name, expr in (_feature_aggregates() | _label_aggregates()).items()
            ]
        )
        .where(F.col("age_days") >= 0)
    )


def days_late_as_of(day: Column) -> Column:
    """Return how many days late a paid or open instalment was as of `day`, clamped to 0-90."""
    return clamp(
        F.datediff(F.least("paid_day", day), "due_day"), 0, DEFAULT_THRESHOLD_DAYS
    )


def is_performing() -> Column:
    """Check whether a `compute_payment_behaviour` row is active and at most 30 days overdue."""
    return F.col("running") & (F.col("overduedays") <= DELINQUENCY_THRESHOLD_DAYS)


def _feature_aggregates() -> dict[str, Column]:
    is_open = F.col("is_open")
    days_ago = F.col("days_ago")
    delay = F.col("delay")
    log_delay = F.log1p(delay)

    def trailing_mean(value: Column, lookback_days: int | None = None) -> Column:
        in_lookback = (
            days_ago.between(1, lookback_days) if lookback_days else days_ago >= 1
        )
        return coalesce_zero(F.avg(F.when(in_lookback, value.cast("double"))))

    oldest_open_age = F.max(F.when(is_open, days_ago))
    last_payment_day = F.coalesce(
        F.max(F.when(~is_open, F.col("paid_day"))), F.min("due_day")
    )
    return {
        "running": F.bool_or(is_open),
        "age_days": F.max(days_ago),
        "overduedays": F.greatest(oldest_open_age, F.lit(0)),
        "can_go_bad": F.coalesce(
            oldest_open_age + PREDICTION_HORIZON_DAYS > DELINQUENCY_THRESHOLD_DAYS,
            F.lit(False),
        ),
        "days_since_payment": F.datediff("cutoff", last_payment_day),
        "late_terms": F.count_distinct(F.when(delay > 0, F.col("seqno"))),
        "late_share": trailing_mean(delay > 0),
        "week_late_share": trailing_mean(delay > 7),
        "worst_delay": F.max(delay),
        "log_delay": trailing_mean(log_delay),
        "log_delay_half_year": trailing_mean(log_delay, 183),
        "log_delay_quarter": trailing_mean(log_delay, 92),
        "log_delay_month": trailing_mean(log_delay, 31),
    }


def _label_aggregates() -> dict[str, Column]:
    cutoff = F.col("cutoff")
    is_open = F.col("is_open")
    cents = F.col("cents")
    horizon_end = F.date_add(cutoff, PREDICTION_HORIZON_DAYS)
    is_owed = is_open & (cents > 0) & (F.col("due_day") <= horizon_end)
    stays_in_arrears = (F.col("days_ago") > 0) & is_open_on(
        F.date_add(cutoff, CURE_DAYS)
    )
    return {
        "went_bad": F.count_if(
            first_day_exceeding_dpd(DELINQUENCY_THRESHOLD_DAYS).between(
                F.date_add(cutoff, 1), horizon_end
            )
        )
        > 0,
        "cured": ~F.bool_or(stays_in_arrears),
        "owed": sum_cents(F.when(is_owed, cents)),
        "collected": sum_cents(F.when(is_owed & ~is_open_on(horizon_end), cents)),
    }
