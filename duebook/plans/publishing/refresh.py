"""Refresh a stored snapshot by full overwrite or incremental merge."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.keys import key_violations
from duebook.plans.snapshot.layout import DATED_SNAPSHOT, SNAPSHOT
from duebook.sources.schemas import COUNT, DAY, ID, NUMBER, TEXT, columns
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

VALIDATION_RESULTS = columns(run_day=DAY, verdict=TEXT, applyid=ID, n_rows=COUNT)

CHANGES = columns(
    applyid=ID,
    change_kind=TEXT,
    changed_columns=TEXT,
    old_overduedays=NUMBER,
    new_overduedays=NUMBER,
    new_row=SNAPSHOT,
)


class ValidatedSnapshot:
    """A snapshot table that is overwritten in full, only after primary key validation passes.

    `verdicts` has one version per `offer` call: a row per invalid ID, or a single row if accepted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, f"{folder}/rows", DATED_SNAPSHOT)
        self.verdicts = VersionedTable(spark, f"{folder}/verdicts", VALIDATION_RESULTS)

    def offer(
        self, snapshot: DataFrame, run_day: date, keys: DataFrame | None = None
    ) -> bool:
        """Overwrite the table unless an ID is null or duplicated. Return True if it was written.

        Pass `keys` if the IDs are cheaper to compute than the full snapshot. The validation result
        is committed first, so an interrupted run never leaves new rows without one.
        """
        with scratch_scope(snapshot.sparkSession):
            violations = materialize(
                key_violations(snapshot if keys is None else keys), "offenders"
            )
            if not violations.isEmpty():
                self._record(run_day, "refused", violations)
                log.warning(
                    "Refused the snapshot of %s; see %s", run_day, self.verdicts.path
                )
                return False
            self._record(
                run_day, "accepted", violations.agg(F.count("*").alias("n_rows"))
            )
            self.table.commit(snapshot.withColumn("run_day", F.lit(run_day)))
            return True

    def _record(self, run_day: date, verdict: str, details: DataFrame) -> None:
        results = details.withColumns(
            {"run_day": F.lit(run_day), "verdict": F.lit(verdict)}
        )
        self.verdicts.commit(results.to(VALIDATION_RESULTS))


class MergedSnapshot:
    """A snapshot table, keyed by ID, maintained through inserts, updates and deletes.

    Version n of the `changes` log transforms version n - 1 of `table` into version n, so
    downstream consumers stay in sync by applying the changes in order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, f"{folder}/rows", SNAPSHOT)
        self.changes = VersionedTable(spark, f"{folder}/changes", CHANGES)

    def merge(self, snapshot: DataFrame) -> DataFrame:
        """Sync the table to `snapshot` and return the changes. IDs must be unique."""
        self._apply_pending()
        version = max(self.table.folders(), default=-1) + 1
        changes = self.changes.commit(
            diff_snapshots(self.table.read(), snapshot), version
        )
        self._apply_pending()
        return changes

    def _apply_pending(self) -> None:
        """Apply published changes that are not yet in the table, e.g. after an interrupted run."""
        for version in sorted(
            self.changes.folders().keys() - self.table.folders().keys()
        ):
            changes = self.changes.read_versions([version])
            self.table.commit(apply_changes(self.table.read(), changes), version)


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per changed ID, using null-safe equality. IDs must be unique per snapshot."""
    old_rows = old.select("applyid", F.struct(*SNAPSHOT.names).alias("old_row"))
    new_rows = new.select("applyid", F.struct(*SNAPSHOT.names).alias("new_row"))
    changed_columns = [
        F.when(~F.equal_null(f"old_row.{name}", f"new_row.{name}"), name)
        for name in sorted(SNAPSHOT.names)
    ]
    kind = (
        F.when(F.isnull("old_row"), "insert")
        .when(F.isnull("new_row"), "delete")
        .otherwise("update")
    )
    return (
        old_rows.join(new_rows, "applyid", "full")
        .where(~F.equal_null("old_row", "new_row"))
        .select(
            "applyid",
            kind.alias("change_kind"),
            F.when(kind == "update", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            F.col("old_row.overduedays").alias("old_overduedays"),
            F.col("new_row.overduedays").alias("new_overduedays"),
            "new_row",
        )
    )


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return `target` with the upserts and deletes applied. This is idempotent."""
    upserts = changes.where(F.col("change_kind") != "delete").select("new_row.*")
    return target.join(changes, "applyid", "left_anti").unionByName(upserts)
