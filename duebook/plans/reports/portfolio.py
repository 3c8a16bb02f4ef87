"""Reports on outstanding balances and exposure. Null amounts are treated as 0 throughout."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.aging import aging_bucket
from duebook.functions.charges import has_type, is_unpaid, is_upcoming
from duebook.functions.dates import month_start
from duebook.functions.money import TOTAL_TYPE, add_amounts, safe_divide, total
from duebook.operators.calendars import cumulative_window
from duebook.operators.keys import uniquely_keyed
from duebook.operators.running import with_range_partitioned_aggregates, running_sum
from duebook.plans.snapshot.layout import INHOUSE, PARTNER
from duebook.plans.snapshot.measures import ARREARS
from duebook.plans.snapshot.scope import get_open_contract_ids
from duebook.rules import DEFAULT_RULES, Rules

# Days past due that a contract must exceed to count towards each portfolio-at-risk ratio.
RISK_THRESHOLDS = (0, 30, 90)
WORKLIST_LENGTH = 20


def aging_buckets(snapshot: DataFrame) -> DataFrame:
    """Sum balances by portfolio and aging bucket, labelling totals `all`. Requires `branch`."""
    return (
        snapshot.withColumn("bucket", aging_bucket("overduedays"))
        .cube("branch", "bucket")
        .agg(
            F.count("*").alias("n_rows"),
            total(_remaining_principal()).alias("principal"),
            total(add_amounts(*ARREARS)).alias("overdue_amount"),
            total("overduefine").alias("penalties"),
        )
        .fillna("all", ["branch", "bucket"])
    )


def portfolio_at_risk(
    snapshot: DataFrame, contracts: DataFrame, run_day: date
) -> DataFrame:
    """Compute, per funder, the share of remaining principal in contracts past each threshold."""
    funders = (
        contracts.where(F.col("dt") == run_day)
        .groupBy("applyid")
        .agg(F.min("fininstid").alias("fininstid"))
    )
    exposures = snapshot.groupBy("applyid", "overduedays").agg(
        F.count("*").alias("copies"), total(_remaining_principal()).alias("held")
    )
    overdue_days = F.col("overduedays")
    principal = total("held")
    return (
        exposures.join(funders, "applyid", "left")
        .groupBy("fininstid")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(F.when(overdue_days > 0, F.col("copies")).otherwise(0)).alias(
                "n_overdue"
            ),
            principal.alias("principal"),
            *[
                safe_divide(total("held", overdue_days > n), principal).alias(f"par{n}")
                for n in RISK_THRESHOLDS
            ],
        )
    )


def collection_worklist(snapshot: DataFrame, top_n: int = WORKLIST_LENGTH) -> DataFrame:
    """Return the top amounts to collect per overdue bucket, excluding null and duplicate IDs.

    Filtering on the rank lets Spark keep only each partition's top rows before the shuffle.
    """
    to_collect = add_amounts(*ARREARS, "overduefine", "legalfee", "collectfee")
    rank_window = Window.partitionBy("bucket").orderBy(
        F.desc("amount_to_collect"), "applyid"
    )
    return (
        uniquely_keyed(snapshot.withColumn("amount_to_collect", to_collect))
        .where((F.col("amount_to_collect") > 0) & (F.col("overduedays") > 0))
        .withColumn("bucket", aging_bucket("overduedays"))
        .select(
            "bucket",
            F.row_number().over(rank_window).alias("priority"),
            "applyid",
            "applycd",
            "amount_to_collect",
            "overduedays",
            "dueterms",
            "recentdeducttime",
        )
        .where(F.col("priority") <= top_n)
    )


def exposure_concentration(snapshot: DataFrame) -> DataFrame:
    """Rank contracts with unique, non-null IDs by remaining principal, with cumulative share."""
    exposures = uniquely_keyed(
        snapshot.select("applyid", _remaining_principal().alias("exposure"))
    )
    ranked = with_range_partitioned_aggregates(
        exposures.where(F.col("exposure") > 0),
        by=[],
        order=[F.desc("exposure"), "applyid"],
        place=running_sum(F.lit(1)),
        running_exposure=running_sum("exposure"),
    )
    total_exposure = ranked.agg(F.sum("exposure")).scalar()
    return ranked.withColumns(
        {
            "running_exposure": F.col("running_exposure").cast(TOTAL_TYPE),
            "running_share": safe_divide("running_exposure", total_exposure),
        }
    )


def maturity_ladder(
    contracts: DataFrame,
    charges: DataFrame,
    partner_terms: DataFrame,
    run_day: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum upcoming principal and interest on open contracts by portfolio and due month."""
    inhouse = charges.where(
        is_unpaid() & is_upcoming(run_day) & has_type(rules.instalment)
    ).select(
        F.lit(INHOUSE).alias("branch"),
        "applyid",
        month_start("due_day").alias("due_month"),
        F.when(has_type(rules.capital), F.col("amount")).alias("principal"),
        F.when(has_type(rules.interest), F.col("amount")).alias("interest"),
    )
    partner = partner_terms.where(F.col("termenddate") >= run_day).select(
        F.lit(PARTNER).alias("branch"),
        "applyid",
        month_start("termenddate").alias("due_month"),
        add_amounts("termnomprin", "termovdprin").alias("principal"),
        add_amounts("termnomint", "termovdint").alias("interest"),
    )
    sum_exprs = [total(name).alias(name) for name in ("principal", "interest")]
    running_total = F.sum(add_amounts("principal", "interest")).over(
        cumulative_window("due_month", "branch")
    )
    return (
        inhouse.unionByName(partner)
        .groupBy("branch", "applyid", "due_month")
        .agg(*sum_exprs)
        .join(get_open_contract_ids(contracts, run_day), "applyid")
        .groupBy("branch", "due_month")
        .agg(F.count("*").alias("n_contracts"), *sum_exprs)
        .withColumn("running_total", running_total.cast(TOTAL_TYPE))
    )


def _remaining_principal() -> Column:
    return add_amounts("remainseed", "remainremain")
