"""Queries that run each corpus operator on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text) and `pages` (page_id, url), each as `<name>.parquet`.
"""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.bpe import Vocabulary, encode_texts
from duebook.llm.decontamination import find_overlaps
from duebook.llm.jaccard_join import jaccard_join
from duebook.llm.language_id import identify_languages, train_language_model
from duebook.llm.licenses import scan_licenses
from duebook.llm.line_dedup import dedup_lines
from duebook.llm.quality_classifier import classify_quality
from duebook.llm.quality_rules import apply_quality_rules, learn_decision_list
from duebook.llm.text_statistics import compute_text_statistics
from duebook.llm.token_files import TextTokenizer, read_token_files, write_token_files
from duebook.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from duebook.sources.scratch import materialize, scratch_path

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary used to encode the corpus."""
    return Vocabulary.from_rank_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def classify_document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents for junk and toxic content.

    Documents have no URL, so `source` is used as a proxy for the host and `lang` as a proxy for
    the path within the site.
    """
    defects = {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    return classify_quality(
        docs, labels, defects, host=F.col("source"), path=F.col("lang")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in each document, with their coverage and position in the text."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "row.doc_id",
        "text",
        "n_lines",
        F.size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back as a per-document index."""
    output_dir = output_dir or scratch_path(spark, "token-files")
    tokenizer = TextTokenizer(get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, end_id=0
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    classes = jaccard_join(docs, shingle_words=4, similarity=0.85).classes
    return classes.select("doc_id", "n_shingles", "component_id")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, load_multilingual_vocabulary(tokenizer_dir), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    statistics = materialize(compute_text_statistics(docs), "statistics")
    rules = learn_decision_list(statistics, labels)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = apply_quality_rules(statistics, rules)
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, based on its text and site."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_document_quality(docs, labels).drop("key")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matching items and positions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark).select(
        "doc_id", "contaminated", F.size("overlaps").alias("n_items"), "overlaps"
    )
