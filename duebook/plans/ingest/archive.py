"""Archive the charges of closed contracts so that the nightly job can skip them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import total
from duebook.operators.skew import lookup_join
from duebook.sources.schemas import LEDGER, NUMBER, TEXT, columns
from duebook.sources.versioned import VersionedTable

SPLIT_LEDGER = columns(LEDGER, store=TEXT, close_year=NUMBER)


def get_closed_contracts(contracts: DataFrame, run_day: date) -> DataFrame:
    """Return contracts whose rows on the run date all have a close date, with their `close_year`."""
    return (
        contracts.where((F.col("dt") == run_day) & F.isnotnull("applyid"))
        .groupBy("applyid")
        .agg(
            F.bool_and(F.isnotnull("closedate")).alias("closed"),
            F.year(F.max("closedate")).alias("close_year"),
        )
        .where("closed")
        .drop("closed")
    )


def split_ledger(
    ledger: DataFrame, contracts: DataFrame, run_day: date, table_path: str
) -> DataFrame:
    """Write the ledger partitioned by store (`live` or `archive`) and close year, and return it.

    Both stores are committed atomically as one version, so a failure cannot lose or duplicate rows.
    """
    closed_contracts = get_closed_contracts(contracts, run_day)
    enriched_ledger = lookup_join(
        ledger, closed_contracts, ["applyid"], "left", spread_by=["chargeid"]
    )
    store = F.when(F.isnull("close_year"), "live").otherwise("archive")
    table = VersionedTable(
        ledger.sparkSession, table_path, SPLIT_LEDGER, ["store", "close_year"]
    )
    return table.commit(enriched_ledger.withColumn("store", store))


def summarize_stores(partitioned_ledger: DataFrame) -> DataFrame:
    """Compute control totals for each store and close year of a split ledger."""
    return partitioned_ledger.groupBy("store", "close_year").agg(
        F.count("*").alias("n_charges"),
        F.count_distinct("applyid").alias("n_contracts"),
        total("amount").alias("total_amount"),
        total("amount", F.isnull("realpaiddate")).alias("unpaid_amount"),
    )
