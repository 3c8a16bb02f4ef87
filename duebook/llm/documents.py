"""Shared DataFrame helpers for corpus operators: row keys, tokenization and labelled sampling."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Replaces a null id in a row key so that those rows sort last.
_NULL_ID_SENTINEL = 2**63 - 1


def row_key() -> Column:
    """Build the non-null `key` column, which orders documents by id.

    Rows with the same id but different text get different keys; duplicate rows share a key.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("variant")).alias(
        "key"
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the original `doc_id` from a row key."""
    return F.nullif(key["id"], F.lit(_NULL_ID_SENTINEL))


def join_by_row_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized table with one row per `key`.

    The document columns are nested in the `row` struct to avoid name collisions. Both sides come
    directly from a shuffle, which lets Spark split skewed partitions automatically.
    """
    return docs.select(F.struct("*").alias("row"), row_key()).join(lookup, "key", how)


def anti_join_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `key` is not in `keys`, with all their columns."""
    return join_by_row_key(docs, keys.select("key"), "left_anti").select("row.*")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array.

    Splitting on a single literal character is several times faster than on a regex, so other
    whitespace characters are normalized to spaces first.
    """
    has_rare_whitespace = reduce(or_, (text.contains(char) for char in "\t\v\f\r"))
    normalized = F.when(
        has_rare_whitespace, F.regexp_replace(text, r"[\x09-\x0D]", " ")
    ).otherwise(F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" ")))
    return F.array_remove(F.split(normalized, " "), "")


def has_word(text: Column) -> Column:
    """Check whether the text contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def resolve_labels(labels: DataFrame, **targets: Column) -> DataFrame:
    """Return one row per labelled `doc_id`, with a boolean column for each target condition.

    Conflicts are resolved by majority vote. Null labels are ignored, and a tie yields null.
    """
    vote_shares = [
        F.avg(target.cast("int")).alias(name) for name, target in targets.items()
    ]
    majority_votes = {
        name: F.when(F.col(name) != 0.5, F.col(name) > 0.5) for name in targets
    }
    return (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(*vote_shares)
        .withColumns(majority_votes)
        .dropna(how="all", subset=list(targets))
    )


def sample_labelled_rows(df: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows, one per `doc_id`, joined to their `resolve_labels` columns.

    Ids are selected by hash, so the sample is deterministic.
    """
    matched_labels = labels.join(df.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    joined = df.join(F.broadcast(sampled_labels), "doc_id")
    first_row = F.min(F.struct(*joined.columns)).alias("first")
    return joined.groupBy("doc_id").agg(first_row).select("first.*")
