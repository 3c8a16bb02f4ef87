"""Cluster contracts by repayment behaviour."""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.charges import is_open_on, is_upcoming
from duebook.plans.models.behaviour import days_late_as_of
from duebook.sources.scratch import materialize

log = logging.getLogger(__name__)

N_SEGMENTS = 5

_MAX_STEPS = 300
_FEATURE_COLUMNS = ("late_share", "unpaid_share", "mean_delay")


def repayment_segments(
    instalments: DataFrame, run_day: date, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Return each contract's repayment features and `segment`, using k-means on scaled features.

    Segments are numbered from most to least punctual, so their labels have a consistent meaning
    across runs.
    """
    delay = days_late_as_of(F.lit(run_day))
    profiles = materialize(
        instalments.where(~is_upcoming(run_day))
        .groupBy("applyid")
        .agg(
            F.avg((delay > 0).cast("int")).alias("late_share"),
            F.avg(is_open_on(run_day).cast("int")).alias("unpaid_share"),
            F.avg(delay).alias("mean_delay"),
        ),
        "profiles",
    )
    stddevs = profiles.agg(*map(F.stddev_pop, _FEATURE_COLUMNS)).first()
    scaled_features = [
        F.col(feature) / stddev
        for feature, stddev in zip(_FEATURE_COLUMNS, stddevs)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))

    feature_vectors = profiles.select(
        array_to_vector(F.array(scaled_features)).alias("features")
    )
    model = KMeans(k=n_segments, maxIter=_MAX_STEPS, tol=0.01, seed=1).fit(
        feature_vectors
    )
    if model.summary.numIter >= _MAX_STEPS:
        log.warning("The segments did not converge in %d steps", _MAX_STEPS)
    centroid_distances = [
        F.struct(
            sum(
                (x - float(mean)) ** 2 for x, mean in zip(scaled_features, centroid)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(sorted(model.clusterCenters(), key=sum))
    ]
    return profiles.withColumn(
        "segment", F.array_min(F.array(centroid_distances))["segment"]
    )
