"""Delinquency buckets by days past due."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A contract is delinquent ("bad") or in default once its days past due exceed these thresholds.
DELINQUENCY_THRESHOLD_DAYS = 30
DEFAULT_THRESHOLD_DAYS = 90

DEFAULTED = "91+"
SETTLED = "settled"

# Inclusive upper bound on days past due for each pre-default bucket.
BUCKET_LIMITS = {
    "current": 0,
    "1-30": DELINQUENCY_THRESHOLD_DAYS,
    "31-60": 60,
    "61-90": DEFAULT_THRESHOLD_DAYS,
}


def aging_bucket(days_past_due: Column | str) -> Column:
    """Map days past due to an aging bucket. Null is treated as current."""
    days = F.coalesce(days_past_due, F.lit(0))
    bucket_cases = [
        F.when(days <= limit, name) for name, limit in BUCKET_LIMITS.items()
    ]
    return F.coalesce(*bucket_cases, F.lit(DEFAULTED))
