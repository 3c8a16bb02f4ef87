"""Estimate per-host and per-path rates with hierarchical empirical Bayes.

Host rates vary around the corpus rate, and path rates around their host's rate. The variance at
each level is estimated by the method of moments and controls how strongly a site with few documents
is shrunk toward its parent level. All site totals derive from one partially aggregated count per
path.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import lookup_join
from duebook.sources.scratch import materialize

# Prior strength, in documents, when sites differ completely (min) or show no difference (max).
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e12


def with_site_rates(
    df: DataFrame, outcome_cols: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add `<outcome>_host_rate` and `<outcome>_path_rate` for each outcome column (values 0 to 1).

    The rates are leave-one-out posterior means per `host` and per (`host`, `path`), which avoids
    target leakage. A null host falls back to the corpus rate, and a null path to its host rate.
    `df` is scanned several times. The `spread_by` columns salt the join for hot sites.
    """
    # Wrap the join keys in structs to make the joins null-safe.
    keyed_df = df.withColumns(
        {"host_key": F.struct("host"), "path_key": F.struct("host", "path")}
    )
    sum_exprs = [
        F.sum(outcome).alias(f"{outcome}_path_sum") for outcome in outcome_cols
    ]
    paths_df = keyed_df.groupBy("host_key", "path_key").agg(
        F.count("*").alias("path_size"), *sum_exprs
    )
    paths_df = materialize(paths_df, "path-totals")
    sum_exprs = [
        F.sum(f"{outcome}_path_sum").alias(f"{outcome}_host_sum")
        for outcome in outcome_cols
    ]
    hosts_df = paths_df.groupBy("host_key").agg(
        F.sum("path_size").alias("host_size"), *sum_exprs
    )
    sites_df = lookup_join(
        paths_df, hosts_df, ["host_key"], "inner", spread_by=["path_key"]
    )
    sites_df = materialize(sites_df.drop("host_key"), "site-totals")

    rates = {}
    for outcome in outcome_cols:
        rates |= _posterior_rates(outcome, *_estimate_priors(df, sites_df, outcome))
    key_counts_df = sites_df.select("path_key", F.col("path_size").alias("count"))
    joined_df = lookup_join(
        keyed_df,
        sites_df,
        ["path_key"],
        "inner",
        spread_by=spread_by,
        key_counts=key_counts_df,
    )
    return joined_df.withColumns(rates).select(*df.columns, *rates)


def _estimate_priors(
    df: DataFrame, sites_df: DataFrame, outcome: str
) -> tuple[float, float, float]:
    """Estimate the corpus rate and the host-level and path-level prior strengths."""
    n_rows, total, variance = df.agg(
        F.count("*"), F.sum(outcome), F.var_pop(outcome)
    ).first()
    corpus_rate = ((total or 0) + 1) / (n_rows + 2)
    variance = variance or 0

    path_size = F.col("path_size")
    host_size = F.col("host_size")
    path_mean = F.col(f"{outcome}_path_sum") / path_size
    host_mean = F.col(f"{outcome}_host_sum") / host_size
    share_of_host = path_size / host_size
    # One-way ANOVA at each level: the between-group sum of squares in excess of sampling noise, and
    # the effective sample size. Host-level terms are allocated proportionally across their paths.
    moments = sites_df.agg(
        F.sum(path_size * (host_mean - corpus_rate) ** 2 - variance * share_of_host)
        + variance,
        F.sum(path_size * (1 - host_size / n_rows)),
        F.sum(
            path_size * (path_mean - host_mean) ** 2 - variance * (1 - share_of_host)
        ),
        F.sum(path_size * (1 - share_of_host)),
    ).first()
    return (
        corpus_rate,
        _prior_strength(variance, *moments[:2]),
        _prior_strength(variance, *moments[2:]),
    )


def _prior_strength(
    variance: float, excess_sum_sq: float | None, effective_size: float | None
) -> float:
    """Return the ratio of within-site to between-site variance, clamped to the strength bounds."""
    if not effective_size or effective_size <= 0 or excess_sum_sq <= 0:
        return _MAX_STRENGTH
    return min(
        max(variance / (excess_sum_sq / effective_size) - 1, _MIN_STRENGTH),
        _MAX_STRENGTH,
    )


def _posterior_rates(
    outcome: str, corpus_rate: float, host_strength: float, path_strength: float
) -> dict[str, Column]:
    def shrink_toward_prior(
        level: str, is_known: Column, prior: Column, strength: float
    ) -> Column:
        leave_one_out_sum = F.greatest(
            F.col(f"{outcome}_{level}_sum") - F.col(outcome), F.lit(0.0)
        )
        rate = (leave_one_out_sum + strength * prior) / (
            F.col(f"{level}_size") - 1 + strength
        )
        return F.when(is_known, rate).otherwise(prior)

    has_host = F.col("host").isNotNull()
    has_path = F.col("path").isNotNull()
    host_rate = shrink_toward_prior("host", has_host, F.lit(corpus_rate), host_strength)
    path_rate = shrink_toward_prior(
        "path", has_host & has_path, host_rate, path_strength
    )
    return {f"{outcome}_host_rate": host_rate, f"{outcome}_path_rate": path_rate}
