"""Apply the lending system's change log (CDC) to the stored ledger instead of reloading a full export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.keys import merge_newest
from duebook.plans.ingest.merged import merge_into_folder
from duebook.sources.schemas import ID, LEDGER, TEXT, columns

UPDATE = "U"
DELETE = "D"

# Each row records the change that produced it. Deleted charges are kept as tombstones, so that a
# late-arriving older update cannot restore them.
TRACKED_LEDGER = columns(LEDGER, changeid=ID, changetype=TEXT)


def merge_ledger_changes(
    ledger: DataFrame, changes: DataFrame, table_path: str
) -> DataFrame:
    """Merge changes into the stored ledger, initialized from `ledger`, and return its active charges."""
    initial_df = ledger.to(TRACKED_LEDGER)
    updates = changes.select(TRACKED_LEDGER.names)
    return get_active_charges(
        merge_into_folder(table_path, initial_df, updates, ["chargeid"], ["changeid"])
    )


def apply_ledger_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each charge's latest change to a plain or tracked `ledger`, returning a tracked ledger."""
    updates = changes.select(TRACKED_LEDGER.names)
    return merge_newest(ledger.to(TRACKED_LEDGER), updates, ["chargeid"], ["changeid"])


def get_active_charges(tracked_ledger: DataFrame) -> DataFrame:
    """Drop the tombstones and change-tracking columns from a tracked ledger."""
    return tracked_ledger.where(~F.col("changetype").eqNullSafe(DELETE)).select(
        LEDGER.names
    )
