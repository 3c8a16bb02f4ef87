"""File exports for external consumers: CSV for funders and JSON account statements for customers."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from duebook.functions.charges import has_type, is_paid, is_unpaid
from duebook.functions.money import coalesce_zero, total
from duebook.operators.skew import lookup_join
from duebook.plans.snapshot.scope import filter_open_contracts
from duebook.rules import DEFAULT_RULES, Rules
from duebook.sources.schemas import COUNT, DAY, ID, NUMBER, SUM, TEXT, TIME, columns
from duebook.sources.versioned import FileFormat, VersionedTable

FUNDER_STATEMENT = columns(
    fininstid=NUMBER,
    applyid=ID,
    applycd=TEXT,
    remark=TEXT,
    unpaid_principal=SUM,
    unpaid_interest=SUM,
)

STATEMENT_TERM = columns(
    seqno=NUMBER, due_day=DAY, billed=SUM, paid=SUM, last_paid_at=TIME, n_open=COUNT
)
CONTRACT_STATEMENT = columns(applyid=ID, terms=ArrayType(STATEMENT_TERM))

# Quotes are doubled, null is an empty field and an empty string is "". Spark reads any string that
# equals `nullValue` as null, even "", so the reader uses a random sentinel that matches no data.
_CSV_DIALECT = {"header": "true", "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_LOSSLESS_CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "charToEscapeQuoteEscaping": '"',  # Without this, a NUL next to a quote is dropped
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    },
)

# Spark's default timestamp format truncates to milliseconds.
_JSON_DIALECT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_LOSSLESS_JSON = FileFormat(
    "json",
    write_options={**_JSON_DIALECT, "ignoreNullFields": "false"},
    read_options={**_JSON_DIALECT, "mode": "FAILFAST"},
)


def funder_statements(
    contracts: DataFrame,
    charges: DataFrame,
    run_day: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each funder's open contracts with their unpaid amounts and collection notes."""
    open_contracts = (
        filter_open_contracts(contracts, run_day)
        .select("fininstid", "applyid", "applycd", "remark")
        .dropna(subset=["fininstid", "applyid"])
        .distinct()
    )
    unpaid_totals = (
        charges.where(is_unpaid() & has_type(rules.instalment))
        .groupBy("applyid")
        .agg(
            total("amount", has_type(rules.capital)).alias("unpaid_principal"),
            total("amount", has_type(rules.interest)).alias("unpaid_interest"),
        )
    )
    return (
        lookup_join(open_contracts, unpaid_totals, ["applyid"], "left")
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in ("unpaid_principal", "unpaid_interest")
            }
        )
        .select(FUNDER_STATEMENT.names)
    )


def get_funder_export_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the funder statement table, stored as CSV and partitioned by funder."""
    return VersionedTable(spark, folder, FUNDER_STATEMENT, ["fininstid"], _LOSSLESS_CSV)


def export_funder_statements(statements: DataFrame, folder: str) -> DataFrame:
    """Replace the previous export, and return the new one as read back from its files."""
    # Rebalancing gives a small funder one file and spreads a large one over many tasks.
    export_table = get_funder_export_table(statements.sparkSession, folder)
    return export_table.commit(statements.hint("rebalance", "fininstid"))


def contract_statements(charges: DataFrame) -> DataFrame:
    """Build one statement per contract, listing the billed and paid amounts for each term."""
    terms = (
        charges.dropna(subset=["applyid", "seqno"])
        .groupBy("applyid", "seqno")
        .agg(
            F.min("due_day").alias("due_day"),
            total("amount").alias("billed"),
            total("amount", is_paid()).alias("paid"),
            F.max("paid_time").alias("last_paid_at"),
            F.count_if(is_unpaid()).alias("n_open"),
        )
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct(*STATEMENT_TERM.names)))
    return terms.groupBy("applyid").agg(sorted_terms.alias("terms"))


def get_contract_statement_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the contract statement table, stored as JSON Lines."""
    return VersionedTable(spark, folder, CONTRACT_STATEMENT, file_format=_LOSSLESS_JSON)


def flatten_statements(statements: DataFrame) -> DataFrame:
    """Flatten statements to one row per term, with its 1-based array position as `entry_no`."""
    entries = statements.select("applyid", F.posexplode("terms").alias("index", "term"))
    return entries.select("applyid", (F.col("index") + 1).alias("entry_no"), "term.*")
