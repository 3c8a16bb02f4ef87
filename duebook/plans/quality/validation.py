"""Row-level validation of the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.keys import key_violations
from duebook.operators.skew import lookup_join
from duebook.sources.schemas import LEDGER, TEXT, columns
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.versioned import VersionedTable

VALIDATED_LEDGER = columns(LEDGER, problems=TEXT, verdict=TEXT)
CLEAN = "clean"
QUARANTINED = "quarantined"

_REQUIRED_COLUMNS = ("applyid", "seqno", "paytype", "amount", "repaydate")
_BILLING_MONTH_PATTERN = r"\A[0-9]{4}(0[1-9]|1[0-2])\z"


def validate_ledger(ledger: DataFrame, contracts: DataFrame, folder: str) -> DataFrame:
    """Write the ledger to clean and quarantined partitions in one job and return all rows."""
    status = F.when(F.col("problems") == "", CLEAN).otherwise(QUARANTINED)
    table = VersionedTable(ledger.sparkSession, folder, VALIDATED_LEDGER, ["verdict"])
    with scratch_scope(ledger.sparkSession):
        return table.commit(
            with_validation_errors(ledger, contracts).withColumn("verdict", status)
        )


def explode_validation_errors(validated: DataFrame) -> DataFrame:
    """Return one row per quarantined ledger row and validation error."""
    quarantined = validated.where(F.col("verdict") == QUARANTINED)
    error = F.explode(F.split("problems", ","))
    return quarantined.select("chargeid", "applyid", "amount", error.alias("problem"))


def with_validation_errors(ledger: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add a `problems` column with each ledger row's comma-separated validation errors.

    Invalid keys are computed from the key columns alone and materialized first. This gives Spark
    accurate size statistics, so the wide ledger rows are not shuffled if few keys are invalid.
    """
    duplicate_ids = materialize(key_violations(ledger, "chargeid"), "repeated_ids")
    unregistered_keys = materialize(
        _find_unregistered_keys(ledger, contracts), "unregistered"
    )
    # A struct join key matches even when its `applycd` field is null.
    keyed = ledger.withColumn("contract", F.struct("applyid", "applycd"))
    flagged = lookup_join(keyed, unregistered_keys, ["contract"], "left")
    flagged = lookup_join(flagged, duplicate_ids, ["chargeid"], "left")

    month_is_valid = F.coalesce(
        F.col("repaymonth").rlike(_BILLING_MONTH_PATTERN), F.lit(False)
    )
    errors = F.concat_ws(
        ",",
        F.when(F.greatest(*map(F.isnull, _REQUIRED_COLUMNS)), "missing_value"),
        F.when(F.col("amount") < 0, "negative_amount"),
        F.when(~month_is_valid, "bad_month"),
        F.col("contract_problem"),
        F.when(F.isnotnull("n_rows"), "repeated_id"),
    )
    return flagged.select(*ledger.columns, errors.alias("problems"))


def _find_unregistered_keys(ledger: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return ledger (ID, code) pairs missing from the contract register, with the error type."""
    join_keys = ["applyid", "applycd"]
    registered = contracts.select(join_keys).distinct()
    known_ids = registered.select("applyid", F.lit(True).alias("known")).distinct()
    ledger_keys = ledger.where(F.isnotnull("applyid")).select(join_keys).distinct()
    unmatched = ledger_keys.join(registered, join_keys, "left_anti")
    error = F.when(F.isnull("known"), "unknown_contract").when(
        F.isnotnull("applycd"), "code_mismatch"
    )
    return (
        lookup_join(unmatched, known_ids, ["applyid"], "left")
        .select(F.struct(*join_keys).alias("contract"), error.alias("contract_problem"))
        .where(F.isnotnull("contract_problem"))
    )
