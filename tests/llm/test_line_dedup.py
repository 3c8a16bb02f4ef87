"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest

from duebook.llm import line_dedup, queries
from duebook.llm.line_dedup import dedup_lines
from duebook.llm.similarity import JaccardThreshold
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_long_text,
    generate_text,
    read_rows,
)
from tests.support import (
    LARGE_SCALE_PLAN_CONF,
    assert_same_rows,
    get_physical_plan,
    override_spark_conf,
)


def brute_force_dedup(rows, threshold):
    seen_word_sets, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines, removed_lines, n_lines = (text or "").split("\n"), [], 0
        for line_idx, line in enumerate(lines):
            if words := frozenset(re.findall("[^ \t\r]+", line.lower())):
                n_lines += 1
                if any(is_similar(words, other, threshold) for other in seen_word_sets):
                    removed_lines.append(line_idx)
                seen_word_sets.add(words)
        deduped_text = "\n".join(
            line for line_idx, line in enumerate(lines) if line_idx not in removed_lines
        )
        results.append((doc_id, text and deduped_text, n_lines, removed_lines))
    return results


def is_similar(left, right, threshold):
    overlap = len(left & right)
    union_size = len(left) + len(right) - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def run_line_dedup(spark, rows, threshold=0.8):
    result_df = dedup_lines(documents(spark, rows), threshold, rarity_bits=8)
    return result_df.select("row.doc_id", "text", "n_lines", "removed_lines").collect()


def generate_near_duplicate_lines(seed):
    rng = random.Random(seed)
    originals = [
        generate_text(rng, size) for size in (1, 2, 4, 5, 9, 10, 20, 60, 75, 90, 200)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, len(line) // 25 + 1))
        for line in originals * 50
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    long_text = generate_long_text(20_000)
    return list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                long_text,
                apply_random_edits(rng, long_text, 300),
            ]
        )
    )


def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark):
    rows = generate_near_duplicate_lines(seed=1)
    assert_same_rows(
        run_line_dedup(spark, rows), brute_force_dedup(rows, Fraction(4, 5))
    )


def test_finds_all_matches_with_skewed_tokens(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_FIRST_COMMON_TOKEN", 0)
    rng = random.Random(2)
    skewed_rows = [
        (n, "a b c " + generate_text(rng, rng.randint(1, 4), "x y")) for n in range(400)
    ]
    with override_spark_conf(
        spark, LARGE_SCALE_PLAN_CONF | {"spark.sql.shuffle.partitions": "8"}
    ):
        actual = run_line_dedup(spark, skewed_rows, 0.7)
    assert_same_rows(actual, brute_force_dedup(skewed_rows, Fraction(7, 10)))


def test_handles_ordering_ties_and_threshold_boundary(spark):
    rows = [
        (
            5,
            "a b c d e\n\nA  b\tc d\r\nx",
        ),  # Four of five words match: exactly at the threshold
        (5, "a b c d e\n\nA  b\tc d\r\nx"),
        (6, "a b c d f"),  # Similar only to the removed line
        (7, "a b c"),
        (7, "y"),
        (-1, "x"),
        (None, "y\nz"),
    ]
    expected = [
        *[(5, "a b c d e\n", 3, [2, 3])] * 2,
        (6, "", 1, [0]),
        (7, "a b c", 1, []),
        (7, "y", 1, []),
        (-1, "x", 1, []),
        (None, "z", 2, [0]),
    ]
    assert_same_rows(run_line_dedup(spark, rows), expected)


def test_plan_splits_lines_once_and_does_not_copy_frequency_table_to_rows(spark):
    sets_df = line_dedup._build_distinct_sets(
        documents(spark, [(1, "a")]), JaccardThreshold(0.8), bits=8
    )
    sets_df.collect()
    plan = get_physical_plan(sets_df)
    assert "ReusedExchange" in plan and not re.search(
        "grades|Python|Arrow|Pandas", plan
    )
    assert max(plan_line.count("split(content") for plan_line in plan.splitlines()) == 1


def test_flags_documents_emptied_by_exact_reordered_or_near_duplicates(spark):
    texts = ["a b c d", "a b c d", "d c b b a", "a b c d e", "b a c d\nx", " \n", None]
    result_df = dedup_lines(documents(spark, list(enumerate(texts))), rarity_bits=8)
    assert_same_rows(
        result_df.where("emptied").select("row.doc_id").collect(), [(1,), (2,), (3,)]
    )


def test_matches_similar_lines_across_power_of_two_size_boundaries(spark):
    size_pairs = [
        (size, size - n_dropped)
        for size in range(2, 84)
        for n_dropped in (size // 5, size // 5 + 1)
    ]
    rows = [
        (
            doc_id,
            "\n".join(" ".join(f"w{doc_id}.{n}" for n in range(size)) for size in pair),
        )
        for doc_id, pair in enumerate(size_pairs)
    ]
    assert_same_rows(
        run_line_dedup(spark, rows), brute_force_dedup(rows, Fraction(4, 5))
    )


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        run_line_dedup(spark, [], 0)


def test_query_matches_brute_force_on_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = brute_force_dedup(
        read_rows(data_dir, "documents", "doc_id", "text"), Fraction(4, 5)
    )
    assert_same_rows(
        queries.line_dedup(spark, str(data_dir)).drop("n_removed").collect(), expected
    )
