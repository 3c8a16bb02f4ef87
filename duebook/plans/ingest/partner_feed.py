"""Parse and store the partner bank's daily update files, and upsert them into its term table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.text import parse_amount, parse_count, parse_day, parse_id
from duebook.plans.ingest.merged import merge_into_folder
from duebook.sources.schemas import (
    DAY,
    ID,
    MONEY,
    PARTNER_FEED,
    PARTNER_TERMS,
    TEXT,
    columns,
)
from duebook.sources.versioned import VersionedTable

VALID_LINES = columns(PARTNER_TERMS, filedate=DAY, lineid=ID)
QUARANTINED_LINES = columns(PARTNER_FEED, problem=TEXT)

_FIELDS = PARTNER_TERMS.names
_AMOUNT_COLUMNS = [field.name for field in PARTNER_TERMS if field.dataType == MONEY]
_PARSERS = {
    "applyid": parse_id,
    "termno": parse_count,
    "termenddate": parse_day,
    **dict.fromkeys(_AMOUNT_COLUMNS, parse_amount),
}


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse each raw line into typed term columns, or set `problem` to its first validation error."""
    tokens = F.split("rawline", r"\|")
    raw_fields = [
        F.nullif(F.trim(F.get(tokens, i)), F.lit("")).alias(n)
        for i, n in enumerate(_FIELDS)
    ]
    # Use a generator so each line is split only once. A plain projection would be inlined into
    # every condition of a downstream filter on `problem`.
    split_fields = F.inline(
        F.array(F.struct(F.size(tokens).alias("n_fields"), *raw_fields))
    )

    parsed_values = {name: parse(F.col(name)) for name, parse in _PARSERS.items()}
    is_malformed = {
        name: F.isnotnull(name) & F.isnull(value)
        for name, value in parsed_values.items()
    }
    validation_error = (
        F.when(~F.col("n_fields").eqNullSafe(len(_FIELDS)), "field_count")
        .when(
            F.isnull(parsed_values["applyid"]) | F.isnull(parsed_values["termno"]),
            "bad_key",
        )
        .when(is_malformed["termenddate"], "bad_date")
        .when(
            F.greatest(*[is_malformed[name] for name in _AMOUNT_COLUMNS]), "bad_amount"
        )
    )
    typed_columns = [
        F.when(F.isnull("problem"), parsed_values.get(n, F.col(n))).alias(n)
        for n in _FIELDS
    ]
    validated = feed.select(*PARTNER_FEED.names, split_fields).withColumn(
        "problem", validation_error
    )
    return validated.select(*QUARANTINED_LINES.names, *typed_columns)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.where(F.isnull("problem")).select(VALID_LINES.names)


class FeedStore:
    """Feed storage: valid lines are typed and partitioned by file date, invalid ones quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = VersionedTable(spark, f"{folder}/lines", VALID_LINES, ["filedate"])
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", QUARANTINED_LINES
        )

    def ingest(self, feed: DataFrame) -> None:
        """Parse and store raw lines, skipping any that were already ingested."""
        parsed = parse_feed(feed)
        self.lines.commit(
            _filter_new_lines(filter_valid_lines(parsed), self.lines).hint(
                "rebalance", "filedate"
            )
        )
        self.quarantine.commit(
            _filter_new_lines(parsed.where(F.isnotnull("problem")), self.quarantine)
        )

    def read(self) -> DataFrame:
        """Return every stored line with either its validation error or its typed values."""
        quarantined = self.quarantine.read_all()
        valid = self.lines.read_all()
        all_lines = quarantined.unionByName(valid, allowMissingColumns=True)
        return all_lines.select("lineid", "filedate", "problem", *_FIELDS)


def upsert_partner_terms(
    partner_terms: DataFrame, feed: DataFrame, folder: str
) -> DataFrame:
    """Upsert raw feed lines into the term table stored in `folder`, and return that table.

    The first call seeds the table from `partner_terms`. Each term keeps its latest line by file
    date, then arrival order, so a late or replayed file never overwrites a newer balance.
    """
    initial_terms = partner_terms.to(VALID_LINES)
    updates = filter_valid_lines(parse_feed(feed))
    key_columns = ["applyid", "termno"]
    version_columns = ["filedate", "lineid"]
    return merge_into_folder(
        folder, initial_terms, updates, key_columns, version_columns
    ).drop("lineid")


def _filter_new_lines(lines: DataFrame, table: VersionedTable) -> DataFrame:
    return (
        lines.join(table.read_all(), "lineid", "left_anti") if table.exists() else lines
    )
