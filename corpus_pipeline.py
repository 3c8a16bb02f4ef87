"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the auxiliary tables `labels` and
`benchmark`. Every stage except the last returns the retained rows with their input columns; extra
columns pass through regardless of name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.bpe import encode_texts
from duebook.llm.decontamination import decontaminate
from duebook.llm.jaccard_join import drop_near_duplicates
from duebook.llm.line_dedup import dedup_lines
from duebook.llm.quality_classifier import drop_rejected
from duebook.llm.queries import (
    classify_document_quality,
    load_multilingual_vocabulary,
    read_table,
)
from duebook.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of being junk or toxic exceeds 0.5.

    Null text is treated as empty. If there are no labels, all documents are retained.
    """
    return drop_rejected(
        docs, classify_document_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents whose lines are all removed.

    `n_chars` is recomputed for modified text. Documents with no removed lines, including those
    with null or empty text, pass through unchanged.
    """
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.size("removed_lines") > 0, text_length).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        dedup_lines(docs)
        .where(~F.col("emptied"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard 0.8 on 5-word shingles).

    Texts with no words never match other texts. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and empty texts are retained."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, BPE `ids`, `n_tokens` and the SHA-256 of the decoded bytes.

    Null text produces no tokens.
    """
    return encode_texts(docs, load_multilingual_vocabulary(), decode=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = PIPELINE_STAGES
    with scratch_scope(spark) as materialize_result:
        for name, stage in filter_stages:
            with scratch_scope(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir), name)
        return materialize_result(last_stage(spark, docs, sf_dir), last_name)
