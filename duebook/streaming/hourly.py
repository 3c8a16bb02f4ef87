"""Hourly aggregation of payments and failed debits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import interval
from duebook.functions.money import total
from duebook.rules import DEFAULT_RULES, Rules
from duebook.sources.schemas import COUNT, LEDGER_CHANGES, SUM, TIME, columns
from duebook.sources.versioned import VersionedTable
from duebook.streaming.feed import is_failed_debit, is_payment
from duebook.streaming.history import partition_by_day
from duebook.streaming.job import Batch, ChangeJob
from duebook.streaming.results import ResultTable

# A change is late if it arrives more than this long after its event time.
LATENESS_THRESHOLD = timedelta(hours=24)

HOURLY_COLLECTIONS = columns(
    hour_start=TIME,
    n_changes=COUNT,
    n_paid=COUNT,
    paid_amount=SUM,
    n_failed=COUNT,
    failed_amount=SUM,
    n_late=COUNT,
)


class HourlyCollectionsJob(ChangeJob):
    """Maintains hourly totals by event time.

    Late changes count only towards `n_late` and are written in full to a separate table. Lateness
    compares `receivedat` with `changedat`, so it is independent of batch boundaries. Each batch
    recomputes only the day partitions that contain its changes.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: Rules = DEFAULT_RULES
    ):
        results = ResultTable(
            spark, f"{base_dir}/results", HOURLY_COLLECTIONS, "hour_start"
        )
        super().__init__(base_dir, results, partition_by_day("changedat"))
        self.rules = rules
        self.set_aside = VersionedTable(spark, f"{base_dir}/late", LEDGER_CHANGES)

    def revise(self, batch: Batch) -> None:
        is_late = F.col("receivedat") > F.col("changedat") + interval(
            LATENESS_THRESHOLD
        )
        is_paid = ~is_late & is_payment()
        is_failed = ~is_late & is_failed_debit(self.rules)
        hourly_totals = (
            self.log.up_to(batch.number, batch.partitions)
            .groupBy(F.window("changedat", "1 hour"))
            .agg(
                F.count_if(~is_late).alias("n_changes"),
                F.count_if(is_paid).alias("n_paid"),
                total("amount", is_paid).alias("paid_amount"),
                F.count_if(is_failed).alias("n_failed"),
                total("amount", is_failed).alias("failed_amount"),
                F.count_if(is_late).alias("n_late"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )
        self.set_aside.commit(batch.changes.where(is_late), batch.number)
        self.results.replace(batch.number, hourly_totals)

    def late_changes(self) -> DataFrame:
        """Return the deduplicated late-arriving changes."""
        return self.set_aside.read_all()
