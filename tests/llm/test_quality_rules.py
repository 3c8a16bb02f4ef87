"""Tests for text statistics against a Python reference, and decision lists on held-out rows."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from duebook.llm import queries
from duebook.llm.quality_rules import (
    DecisionList,
    Threshold,
    apply_quality_rules,
    learn_decision_list,
)
from duebook.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import (
    assert_matches_duckdb,
    documents,
    read_labelled_corpus,
    generate_long_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_physical_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels_df(spark, rows):
    return table(spark, {"doc_id": pa.int64(), "quality": pa.int32()}, rows)


def test_statistics_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab#𠀀   \n\n\t\r", k=rng.randrange(60)))
        for _ in range(300)
    ]
    rows = with_edge_case_rows(
        [*texts, generate_long_text(), "a " * 100_000, "a b\n" * 50_000]
    )
    stats_df = compute_text_statistics(documents(spark, rows))
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert_same_rows(stats_df.select("doc_id", *COUNT_COLUMNS).collect(), expected)


def test_base_rule_boundaries_and_learned_rule_precedence(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        None,
        *map(" ".join, [unique_words[:49], unique_words, unique_words + ["a"] * 50]),
    ]
    texts += [
        " ".join(unique_words + ["a"] * 51),
        "# ".join(unique_words),
        "# ".join(unique_words + ["b"]),
    ]
    symbol_threshold = Threshold("symbols_per_word", True, 0.5)
    length_threshold = Threshold("n_words", False, 50)
    decision_list = DecisionList(
        ((symbol_threshold, length_threshold), (symbol_threshold,))
    )
    predictions_df = apply_quality_rules(
        compute_text_statistics(documents(spark, list(enumerate(texts)))), decision_list
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(predictions_df))
    assert [tuple(row[-3:]) for row in sorted(predictions_df.collect())] == [
        (True, None, False),
        (True, None, False),
        (False, None, True),
        (False, None, True),
        (True, None, False),
        (False, "symbols_per_word > 0.5 AND n_words <= 50", False),
        (False, "symbols_per_word > 0.5", False),
    ]


def test_learns_disjunction_of_conjunctions_from_noisy_labels(spark):
    rng = random.Random(2)
    points = [
        (n, rng.random(), rng.random(), float(rng.randrange(5))) for n in range(4000)
    ]
    is_bad = {n: x > 0.8 or (y <= 0.3 and z > 2) for n, x, y, z in points}
    labels = [(n, int(is_bad[n] == (rng.random() < 0.02))) for n in range(3000)]
    stats_df = table(
        spark, {"doc_id": pa.int64(), **dict.fromkeys("xyz", pa.float64())}, points
    )
    decision_list = learn_decision_list(
        stats_df, make_labels_df(spark, labels), "xyz", max_training_rows=2000
    )
    held_out_rows = (
        stats_df.where("doc_id >= 3000")
        .select("doc_id", decision_list.first_match())
        .collect()
    )
    assert sum(is_bad[n] == bool(rule) for n, rule in held_out_rows) >= 980
    assert sum(map(len, decision_list.rules)) <= 8


def test_learns_no_rules_from_missing_tied_or_inseparable_labels(spark):
    stats_df = compute_text_statistics(
        documents(spark, [(n, "same") for n in (1, 1, 2, 3, 4, None)])
    )
    edge_case_labels = [(1, 0), (1, 1), (2, None), (None, 0), (3, 0), (4, 1), (9, 0)]
    for labels in ([], edge_case_labels):
        assert learn_decision_list(stats_df, make_labels_df(spark, labels)).rules == ()
    empty_df = compute_text_statistics(documents(spark, []))
    decision_list = learn_decision_list(
        empty_df, make_labels_df(spark, edge_case_labels)
    )
    assert apply_quality_rules(empty_df, decision_list).collect() == []


def test_learned_rules_generalize_to_held_out_documents(spark, data_root):
    docs_df, labels_df = read_labelled_corpus(spark, data_root / "sf0.01")
    stats_df = compute_text_statistics(docs_df)
    is_held_out = F.col("doc_id") % 3 == 0
    decision_list = learn_decision_list(stats_df, labels_df.where(~is_held_out))
    predictions_df = apply_quality_rules(stats_df, decision_list).join(
        labels_df.where(is_held_out), "doc_id"
    )
    is_correct = [
        row.kept == row.quality
        for row in predictions_df.collect()
        if not row.base_failed
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_query_matches_duckdb_on_sample_corpus(spark, data_root):
    result_df = queries.quality_rule_verdicts(
        spark, data_dir := str(data_root / "sf0.01")
    )
    assert_matches_duckdb(
        result_df.drop("kept", "rule"), "base_quality_counts", data_dir
    )
    assert result_df.where("kept AND base_failed").isEmpty()
