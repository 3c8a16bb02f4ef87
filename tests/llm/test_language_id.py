"""Tests for language identification against a reference implementation and held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from duebook.llm import queries
from duebook.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import documents, generate_long_text, generate_text, read_rows
from tests.support import assert_same_rows

# Syllables for three synthetic languages.
LANGUAGES = {
    "ka": "ka ri to mu sen da",
    "ko": "ko ri tö mu san de",
    "zu": "zu ßy qa ж 日",
}
MIN_SHARE = 0.002


def train_model(spark, rows):
    return train_language_model(
        documents(spark, rows, lang=pa.string()), min_share=MIN_SHARE
    )


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_predictions(rows, texts):
    weights = defaultdict(Counter)
    for lang in LANGUAGES:
        words = [
            word
            for _, text, doc_lang in rows
            if doc_lang == lang
            for word in (text or "").split()
        ]
        for order in range(5):
            counts = Counter(
                feature for word in words for feature in features(word, order)
            )
            for feature, count in counts.items():
                if count >= MIN_SHARE * counts.total():
                    weights[order, feature][lang] = math.log(
                        10 * count / counts.total() / MIN_SHARE
                    )
    for text in texts:
        scores = dict.fromkeys(LANGUAGES, 0.0)
        for word in text.split():
            for order in (0, 4, 3, 2, 1):
                if known_features := [
                    (order, f) for f in features(word, order) if (order, f) in weights
                ]:
                    break
            for lang in scores:
                scores[lang] += sum(
                    weights[feature][lang] / len(known_features)
                    for feature in known_features
                )
        best_lang = max(scores, key=scores.get)
        yield best_lang, 1 / sum(
            math.exp(score - scores[best_lang]) for score in scores.values()
        )


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 40, LANGUAGES[lang]), lang)
        for n, lang in enumerate([*LANGUAGES] * 9)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "ka"),
        (50, "zu zu zu", None),
        (51, "", "mute"),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_model(spark, training_rows)


def test_ngram_backoff_matches_reference(spark, training_rows, model):
    rng = random.Random(2)
    mixed_syllables = " ".join(LANGUAGES.values()) + " x é"
    texts = [
        generate_text(rng, rng.randint(1, 3), mixed_syllables) + " xkx"
        for _ in range(200)
    ]
    actual = sorted(
        identify_languages(documents(spark, list(enumerate(texts))), model).collect()
    )
    expected = list(reference_predictions(training_rows, texts))
    assert [row.lang_pred for row in actual] == [lang for lang, _ in expected]
    assert [row.score for row in actual] == pytest.approx(
        [score for _, score in expected], rel=1e-4
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, "ωω"),
        *[(None, generate_long_text())] * 2,
    ]
    expected = [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (4, "ka", 1 / 3)]
    actual = identify_languages(documents(spark, rows), model).collect()
    assert_same_rows(actual, [*expected, *[(None, "ka", 1.0)] * 2])


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    predictions_df = identify_languages(
        documents(spark, [(1, "word")]), train_model(spark, [])
    )
    assert predictions_df.collect() == [(1, "und", 0.0)]


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    true_langs = dict(
        read_rows(data_dir := data_root / "sf0.01", "documents", "doc_id", "lang")
    )
    rows = queries.document_languages(spark, str(data_dir)).collect()
    is_held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_langs}
    assert {row.doc_id: row.held_out for row in rows} == is_held_out
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
