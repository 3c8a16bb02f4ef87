"""Tests comparing spaced-seed matching with brute-force alignment of every document and item."""

import random
import re

import pyarrow as pa
import pytest

from duebook.llm import queries
from duebook.llm.decontamination import SpacedSeeds, decontaminate, find_overlaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_text,
    read_rows,
    table,
)
from tests.support import assert_same_rows


def benchmark(spark, items):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, items)


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_overlap(text, item_id, item_text):
    doc_words = dict(enumerate(tokenize_words(text)))
    item_words = tokenize_words(item_text)
    matches = set()
    for offset in range(-len(item_words), len(doc_words)):
        match_positions = [
            pos
            for pos, word in enumerate(item_words)
            if word == doc_words.get(pos + offset)
        ]
        for start in match_positions:
            window = [pos for pos in match_positions if start <= pos < start + 13]
            if len(window) >= min(11, len(item_words)):
                matches |= {(pos + offset, pos) for pos in window}
    if matches:
        doc_positions, item_positions = zip(*matches)
        yield item_id, min(doc_positions), max(doc_positions), len(
            set(item_positions)
        ), len(item_words)


@pytest.mark.parametrize("seeds_per_pass", [10**6, 100])
def test_overlaps_with_substitutions_match_brute_force(spark, seeds_per_pass):
    rng = random.Random(1)
    items = list(
        enumerate(
            generate_text(rng, size) for size in (7, 8, 10, 11, 12, 13, 14, 30, 50)
        )
    )
    texts = list(EDGE_CASE_TEXTS)
    for _, item in items * 20:
        passage = item.split()[rng.choice([0, 0, 1, 2]) :][
            : rng.choice([11, 13, 20, 99])
        ]
        for pos in rng.sample(range(len(passage)), rng.choice([0, 0, 1, 2, 2, 3])):
            passage[pos] = "other"
        prefix, suffix = (generate_text(rng, rng.choice([0, 9])) for _ in range(2))
        texts.append(
            rng.choice([" ", ", ", "\n"]).join([prefix, *passage, suffix]).title()
        )

    edge_case_items = [*items, items[-1], (20, None), (21, "")]
    docs = documents(spark, list(enumerate(texts)))
    actual = find_overlaps(
        docs, benchmark(spark, edge_case_items), seeds_per_pass=seeds_per_pass
    )
    expected = [
        [hit for item in items for hit in find_overlap(text, *item)] for text in texts
    ]
    assert sorted(actual.collect()) == [
        (doc_id, bool(hits), hits) for doc_id, hits in enumerate(expected)
    ]
    assert 40 < sum(map(bool, expected)) < len(texts) - 40


def test_items_shorter_than_mask_require_full_match(spark):
    items = [
        (size, " ".join(f"w{size}x{pos}" for pos in range(size)))
        for size in range(1, 9)
    ]
    texts = [None, "", "?!"]
    for _, item in items:
        texts += [
            item,
            f"See: {item.upper()}, and {item}",
            item.replace("x0", "y"),
            item[:-1],
        ]
    docs = documents(spark, list(enumerate(texts)))
    actual = sorted(
        find_overlaps(docs, benchmark(spark, [*items, (9, "?!")])).collect()
    )
    assert [row.contaminated for row in actual] == [False] * 3 + [
        True,
        True,
        False,
        False,
    ] * 8
    expected = [
        [hit for item in items for hit in find_overlap(text, *item)] for text in texts
    ]
    assert [row.overlaps for row in actual] == expected


def test_decontaminate_filters_by_text_regardless_of_id(spark):
    item = generate_text(random.Random(2), 20)
    clean_text = generate_long_text()
    rows = [
        (1, f"{clean_text} {item}"),
        (1, clean_text),
        (2, item),
        (2, item),
        (None, item),
    ]
    rows += [(None, None)] * 2
    actual = decontaminate(
        docs := documents(spark, rows), benchmark(spark, [(None, item)])
    )
    assert actual.dtypes == docs.dtypes
    assert_same_rows(
        actual.select("doc_id", "text").collect(),
        [(1, clean_text), *[(None, None)] * 2],
    )


def test_empty_tables_produce_no_overlaps(spark):
    item = generate_text(random.Random(2), 20)
    assert (
        find_overlaps(documents(spark, []), benchmark(spark, [(1, item)])).collect()
        == []
    )
    actual = find_overlaps(documents(spark, [(1, item)]), benchmark(spark, []))
    assert actual.collect() == [(1, False, [])]


def test_rejects_masks_that_could_miss_an_overlap():
    SpacedSeeds(window=13, substitutions=3, masks=("#-###", "##-##"))
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("######",))


def test_query_finds_all_exact_matches_in_sample_corpus(spark, data_root):
    data_dir = data_root / "sf0.01"
    items, docs = (
        [
            (row_id, f" {' '.join(tokenize_words(text))} ")
            for row_id, text in read_rows(data_dir, name, key, "text")
        ]
        for name, key in (("benchmark", "item_id"), ("documents", "doc_id"))
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    rows = queries.benchmark_overlaps(spark, str(data_dir)).collect()
    actual = {(row.doc_id, hit.item_id) for row in rows for hit in row.overlaps}
    assert len(rows) == len(docs) and exact_matches and exact_matches <= actual
    assert all(
        list(find_overlap(dict(docs)[doc_id], item_id, dict(items)[item_id]))
        for doc_id, item_id in actual - exact_matches
    )
