"""Build an SCD Type 2 history from daily snapshots of the contract register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TRACKED_COLUMNS = ("applycd", "closedate", "fininstid")


def contract_versions(contracts: DataFrame) -> DataFrame:
    """Return one row per period in which a contract's code, close date and funder were unchanged.

    Conflicting rows for the same day are deduplicated by keeping the lowest, with nulls last.
    `valid_to` is the next version's start date. Gaps in a contract's snapshots do not end a version.
    """
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    nulls_last_key = F.struct(
        *[part for name in _TRACKED_COLUMNS for part in (F.isnull(name), F.col(name))]
    )
    daily_values = (
        contracts.where(F.isnotnull("applyid"))
        .groupBy("applyid", "dt")
        .agg(F.min_by(tracked_values, nulls_last_key).alias("values"))
    )

    contract_window = Window.partitionBy("applyid").orderBy("dt")
    has_changed = ~F.equal_null("values", F.lag("values").over(contract_window))
    versions = (
        daily_values.withColumn("changed", has_changed)
        .withColumn(
            "version_no", F.count_if("changed").over(contract_window).cast("int")
        )
        .select("applyid", "version_no", "values.*", "dt")
        .groupBy("applyid", "version_no", *_TRACKED_COLUMNS)
        .agg(F.min("dt").alias("valid_from"), F.count("*").alias("n_days"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("applyid").orderBy("version_no")
    )
    return versions.select(
        "applyid",
        "version_no",
        *_TRACKED_COLUMNS,
        "valid_from",
        valid_to.alias("valid_to"),
        "n_days"
    )
