"""Detect duplicate charges, outlier amounts and gaps in repayment schedules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.charges import has_type, in_regular_term
from duebook.functions.money import TOTAL_TYPE
from duebook.operators.running import with_range_partitioned_aggregates, running_sum
from duebook.operators.skew import split_by_hot_keys
from duebook.plans.snapshot.layout import INHOUSE, PARTNER
from duebook.rules import DEFAULT_RULES, Rules

# An outlier differs from its group's median by more than this factor. Small groups are skipped.
OUTLIER_FACTOR = 20
MIN_GROUP_SIZE = 5

_GROUP_KEYS = ["applyid", "paytype"]


def duplicate_charges(charges: DataFrame) -> DataFrame:
    """Find duplicates by contract, term, type, amount and due date, with the excess amount.

    A group with one charge ID is `redelivered`; a group with several is `double_posted`.
    """
    dedup_keys = ["applyid", "seqno", "paytype", "amount", "due_day"]
    return (
        charges.dropna(subset=dedup_keys)
        .groupBy(dedup_keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("chargeid").alias("n_ids"),
            F.min("chargeid").alias("first_chargeid"),
            F.count("paid_time").alias("n_paid"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn(
            "kind",
            F.when(F.col("n_ids") == 1, "redelivered").otherwise("double_posted"),
        )
        .withColumn(
            "excess_amount", (F.col("amount") * (F.col("n_rows") - 1)).cast(TOTAL_TYPE)
        )
    )


def unusual_charges(charges: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find principal and interest outliers against the exact median per contract and type."""
    eligible = charges.where(has_type(rules.monthly) & in_regular_term())
    eligible = eligible.select("chargeid", *_GROUP_KEYS, "amount").dropna(
        subset=["applyid", "amount"]
    )
    regular_rows, hot_rows = split_by_hot_keys(eligible, _GROUP_KEYS)
    with_medians = _with_median(regular_rows)
    if hot_rows is not None:
        with_medians = with_medians.unionByName(_with_median_for_hot_keys(hot_rows))

    amount = F.col("amount")
    median = F.col("median_amount")
    deviation = F.when(amount > median * OUTLIER_FACTOR, "high").when(
        amount * OUTLIER_FACTOR < median, "low"
    )
    return (
        with_medians.where((F.col("n_peers") >= MIN_GROUP_SIZE) & (median > 0))
        .select(
            *eligible.columns, "median_amount", "n_peers", deviation.alias("deviation")
        )
        .where(F.isnotnull("deviation"))
    )


def schedule_gaps(
    charges: DataFrame, partner_terms: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find ranges of missing term numbers before each contract's last term, in both portfolios."""
    inhouse = charges.where(has_type(rules.capital)).select(
        F.lit(INHOUSE), "applyid", "seqno"
    )
    partner = partner_terms.select(F.lit(PARTNER), "applyid", "termno")
    terms = inhouse.union(partner).toDF("branch", "applyid", "term").dropna()

    contract_window = Window.partitionBy("branch", "applyid")
    previous_term = F.lag("term", default=0).over(contract_window.orderBy("term"))
    return (
        terms.where(F.col("term") > 0)
        .distinct()
        .select(
            "branch",
            "applyid",
            (previous_term + 1).alias("first_missing"),
            (F.col("term") - 1).alias("last_missing"),
            F.max("term").over(contract_window).alias("last_term"),
        )
        .where(F.col("first_missing") <= F.col("last_missing"))
    )


def _with_median(df: DataFrame) -> DataFrame:
    """Add `n_peers` and `median_amount` with a single shuffle, for groups that fit in one task."""
    group_window = Window.partitionBy(_GROUP_KEYS)
    counts = {
        "n_peers": F.count("*").over(group_window),
        "n_up_to": F.row_number().over(group_window.orderBy("amount")),
    }
    ranked = df.withColumns(counts)
    return ranked.withColumn("median_amount", _lower_median().over(group_window)).drop(
        "n_up_to"
    )


def _with_median_for_hot_keys(df: DataFrame) -> DataFrame:
    """Add `n_peers` and `median_amount` without shuffling a whole group to one task.

    Both broadcast tables have one row per hot key, and `split_by_hot_keys` bounds the key count.
    """
    histogram = df.groupBy(*_GROUP_KEYS, "amount").count()
    cumulative = with_range_partitioned_aggregates(
        histogram, _GROUP_KEYS, ["amount"], n_up_to=running_sum("count")
    )
    group_sizes = cumulative.groupBy(_GROUP_KEYS).agg(F.sum("count").alias("n_peers"))
    medians = (
        cumulative.join(F.broadcast(group_sizes), _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS, "n_peers")
        .agg(_lower_median().alias("median_amount"))
    )
    return df.join(F.broadcast(medians), _GROUP_KEYS)


def _lower_median() -> Column:
    return F.min(F.when(F.col("n_up_to") >= F.col("n_peers") / 2, F.col("amount")))
