"""Tests for the grouped prefix-filter join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from duebook.llm import queries, shingles
from duebook.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    documents,
    apply_random_edits,
    generate_long_text,
    generate_text,
)
from tests.support import LARGE_SCALE_PLAN_CONF, assert_same_rows, override_spark_conf


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left, right, percent):
    overlap = len(left & right)
    return overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_clusters(rows, width, percent):
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if is_similar(shingle_sets[a], shingle_sets[b], percent):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    ]


def generate_near_duplicates(seed):
    """Generate star and chain near-duplicate clusters, texts sharing a passage, and edge cases."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "É",
        "é",
        "a b",
        "b a",
        "a a a a a a",
        "a " * 9,
    ]
    for size in (6, 20, 45, 120):
        original = chain_text = generate_text(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(40)
        ]
        texts += [
            chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(15)
        ]
        texts += [
            f"{original} {generate_text(rng, rng.randint(1, size // 3))}"
            for _ in range(10)
        ]
    texts += [
        long_text := generate_long_text(),
        apply_random_edits(rng, long_text, 100),
    ]
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "settings"),
    [(4, 85, {}), (2, 70, LARGE_SCALE_PLAN_CONF)],
    ids=["small", "large"],
)
def test_clusters_and_links_match_brute_force(
    spark, monkeypatch, width, percent, settings
):
    if settings:
        monkeypatch.setattr(shingles, "_MIN_COMMON_DOCUMENTS", 30)
        monkeypatch.setattr(shingles, "_BUCKET_SHINGLES", 10_000)
    rows = generate_near_duplicates(seed=width)
    with override_spark_conf(spark, settings):
        result = jaccard_join(documents(spark, rows), width, percent / 100)
    clusters = result.classes.select("doc_id", "n_shingles", "component_id").collect()
    assert_same_rows(clusters, brute_force_clusters(rows, width, percent))

    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    links = result.links.collect()
    assert len(links) > 50
    for left, right, similarity in links:
        assert similarity == len(shingle_sets[left] & shingle_sets[right]) / len(
            shingle_sets[left] | shingle_sets[right]
        )


def test_links_large_cluster_without_generating_all_pairs(spark):
    rng = random.Random(3)
    original = generate_text(rng, 300)
    result = jaccard_join(
        documents(
            spark, [(n, apply_random_edits(rng, original, 1)) for n in range(500)]
        )
    )
    assert result.classes.select("component_id").distinct().collect() == [(0,)]
    assert result.links.count() < 2 * 500


def test_all_links_returns_every_similar_pair_of_distinct_sets(spark):
    rows = generate_near_duplicates(seed=5)
    min_id_by_set = {}
    for doc_id, text in sorted(rows):
        min_id_by_set.setdefault(frozenset(get_shingles(text, 5)), doc_id)
    expected_pairs = [
        (min_id_by_set[a], min_id_by_set[b])
        for a, b in combinations(min_id_by_set, 2)
        if is_similar(a, b, percent=80)
    ]
    links = jaccard_join(documents(spark, rows), all_links=True).links.collect()
    assert_same_rows([sorted(link[:2]) for link in links], expected_pairs)


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    first, second, third = (
        generate_text(random.Random(seed), 100) for seed in range(3)
    )
    rows = [
        (1, first),
        (1, first),
        (2, first + " x"),
        (2, second),
        (None, second + " y"),
    ]
    rows += [(None, third), (None, third), (3, None), (4, None)]
    deduped_df = drop_near_duplicates(docs_df := documents(spark, rows))
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [(1, first), (2, second), (None, third), (3, None), (4, None)]
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).classes.collect() == []


def test_query_matches_duckdb_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.near_duplicate_classes(spark, data_dir)
    assert_matches_duckdb(result_df, "near_duplicate_classes", data_dir)
