"""Tests for site-rate shrinkage properties and classifier accuracy on held-out documents."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duebook.llm import queries
from duebook.llm.site_priors import with_site_rates
from duebook.llm.text_classifier import TextFeatures, train_text_classifier
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    read_labelled_corpus,
    generate_long_text,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import LARGE_SCALE_PLAN_CONF, assert_same_rows, override_spark_conf

SITE_COLUMNS = {"source": pa.string(), "lang": pa.string()}
EDGE_CASE_LABELS = [
    (0, 0, None),
    (1, 1, 1),
    (1, 1, 0),
    (2, None, None),
    (3, 0, 1),
    (None, 0, 1),
]


def make_labels_df(spark, rows):
    return table(
        spark, {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}, rows
    )


def rates_by_site(spark, site_counts):
    """Return a good document's (host, path) rates for each site, given its (bad, good) counts."""
    rows = [
        (*site, label)
        for site, (n_bad, n_good) in site_counts.items()
        for label in [1.0] * n_bad + [0.0] * n_good
    ]
    columns = {
        "n": pa.int64(),
        "host": pa.string(),
        "path": pa.string(),
        "bad": pa.float64(),
    }
    indexed_df = table(spark, columns, [(n, *row) for n, row in enumerate(rows)])
    rate_rows = with_site_rates(indexed_df, ["bad"], spread_by=["n"]).collect()
    assert len(rate_rows) == len(rows)
    return {
        (r.host, r.path): (r.bad_host_rate, r.bad_path_rate)
        for r in rate_rows
        if not r.bad
    }


def test_sparse_site_rates_shrink_toward_parent_rate(spark):
    site_counts = {
        ("spam", "/a"): (190, 10),
        ("spam", "/new"): (0, 1),
        ("fine", "/a"): (10, 590),
        ("fine", "/forum"): (50, 50),
        ("fine", None): (0, 5),
        ("new", "/a"): (0, 1),
        (None, "/a"): (0, 20),
    }
    with override_spark_conf(spark, LARGE_SCALE_PLAN_CONF):
        rates = rates_by_site(spark, site_counts)
    global_rate = (250 + 1) / (927 + 2)
    assert (
        rates["new", "/a"]
        == rates[None, "/a"]
        == pytest.approx((global_rate, global_rate))
    )
    assert rates["spam", "/new"] == pytest.approx((0.95, 0.95), abs=0.01)
    assert rates["fine", None] == pytest.approx((60 / 704, 60 / 704), abs=0.01)
    assert 0.4 < rates["fine", "/forum"][1] < 50 / 99 and rates["fine", "/a"][1] < 0.02


def test_sites_within_sampling_noise_get_pooled_rate(spark):
    rates = rates_by_site(spark, {(f"host{n}", "/"): (9 + n, 91 - n) for n in range(3)})
    assert [rate for pair in rates.values() for rate in pair] == pytest.approx(
        [31 / 302] * 6
    )


def test_site_prior_determines_prediction_for_uninformative_text(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 60), "spam" if n % 3 == 0 else "fine", "en")
        for n in range(300)
    ]
    labels = [(n, int((n % 3 > 0) != (n % 50 == 1)), 0) for n in range(300)]
    text = generate_text(rng, 60)
    rows += [
        (300, text, "spam", "en"),
        (301, text, "fine", "de"),
        (302, text, "new", "en"),
    ]
    predictions_df = queries.classify_document_quality(
        documents(spark, rows, **SITE_COLUMNS), make_labels_df(spark, labels)
    )
    spam_site_row, good_site_row, new_site_row = (
        predictions_df.where("doc_id >= 300").sort("doc_id").collect()
    )
    assert spam_site_row.junk_evidence == good_site_row.junk_evidence
    assert spam_site_row.junk_risk > new_site_row.junk_risk > good_site_row.junk_risk
    assert (spam_site_row.kept, good_site_row.kept, spam_site_row.toxic_risk) == (
        False,
        True,
        0,
    )


@pytest.mark.parametrize(
    "labels", [[], [*EDGE_CASE_LABELS, (99, 0, 0)]], ids=["no labels", "odd labels"]
)
def test_handles_edge_case_rows(spark, labels):
    text_rows = with_edge_case_rows(["$$$ ###", generate_long_text()])
    rows = [
        (*row, *site)
        for row, site in zip(text_rows, [("a", "en"), (None, "en"), ("a", None)] * 9)
    ]
    docs_df = documents(spark, rows, **SITE_COLUMNS)
    predictions = queries.classify_document_quality(
        docs_df, make_labels_df(spark, labels)
    ).collect()
    assert_same_rows([(row.doc_id,) for row in predictions], [row[:1] for row in rows])
    assert all(
        0 <= row.junk_risk <= 1 and 0 <= row.toxic_risk <= 1 for row in predictions
    )
    assert labels or all(row.kept for row in predictions)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [], **SITE_COLUMNS)
    assert (
        queries.classify_document_quality(
            empty_df, make_labels_df(spark, [(1, 0, 1)])
        ).collect()
        == []
    )


def test_classifier_is_accurate_on_held_out_documents(spark, data_root):
    docs_df, labels_df = read_labelled_corpus(spark, data_root / "sf0.1")
    is_held_out = F.col("doc_id") % 3 == 0
    predictions_df = queries.classify_document_quality(
        docs_df, labels_df.where(~is_held_out)
    )
    rows = predictions_df.join(labels_df.where(is_held_out), "doc_id").collect()

    def get_retention_rate(subset):
        return sum(row.kept for row in subset) / len(subset)

    assert (
        get_retention_rate([row for row in rows if row.quality and not row.toxic])
        >= 0.99
    )
    assert get_retention_rate([row for row in rows if not row.quality]) <= 0.03
    assert get_retention_rate([row for row in rows if row.toxic]) <= 0.05


def test_learns_weight_for_every_significant_word(spark):
    # The insults are random strings generated for this test.
    rng = random.Random(3)
    insults = ["".join(rng.choices("bcfgjqwxyz", k=8)) for _ in range(400)]
    toxic_rows = [
        (True, " ".join([generate_text(rng, 30), *rng.sample(insults, 20)]))
        for _ in range(600)
    ]
    clean_rows = [
        (False, f"{generate_text(rng, 30)} {generate_text(rng, 20, 'kar ito mus')}")
        for _ in range(3000)
    ]
    training_df = table(
        spark, {"toxic": pa.bool_(), "text": pa.string()}, toxic_rows + clean_rows
    )
    classifier = train_text_classifier(training_df, "toxic")
    weights = dict(zip(classifier.cues, classifier.cue_weights))
    assert sum(weights.get(f"{insult} ", 0) > 0 for insult in insults) == len(insults)
    scores = classifier.evidence(
        TextFeatures(pa.array([toxic_rows[0][1], clean_rows[0][1]]))
    )
    assert scores[0] > 0 > scores[1]


def test_toxicity_recall_per_language_is_robust_to_labelled_near_duplicates(
    spark, data_root
):
    docs_df, labels_df = read_labelled_corpus(spark, data_root / "sf0.1")
    docs_df = docs_df.select("doc_id", "text", *SITE_COLUMNS)
    is_held_out = F.col("doc_id") % 3 == 0
    toxic_df = docs_df.join(labels_df.where(~is_held_out), "doc_id").where(
        "toxic = 1 AND quality = 1"
    )
    original = (
        toxic_df.where("lang = 'en' AND length(text) > 3000").sort("doc_id").first()
    )

    # The near-duplicates and their edits are synthetic test data.
    rng = random.Random(4)
    ids = range(10**9, 10**9 + 1500)
    near_duplicates = [
        (n, apply_random_edits(rng, original.text, 5), original.source, "en")
        for n in ids
    ]
    predictions_df = queries.classify_document_quality(
        docs_df.union(
            documents(spark, near_duplicates, **SITE_COLUMNS).select(docs_df.columns)
        ),
        labels_df.where(~is_held_out).unionByName(
            make_labels_df(spark, [(n, 1, 1) for n in ids])
        ),
    )
    held_out_df = predictions_df.join(labels_df.where(is_held_out), "doc_id").join(
        docs_df, "doc_id"
    )
    kept_flag = F.col("kept").cast("int")
    metrics_df = held_out_df.groupBy("lang").agg(
        F.avg(F.when(F.expr("toxic = 1"), 1 - kept_flag)).alias("toxic_dropped"),
        F.avg(F.when(F.expr("toxic = 0 AND quality = 1"), kept_flag)).alias(
            "clean_kept"
        ),
    )
    rows = metrics_df.collect()
    assert len(rows) == 4
    assert all(
        row.toxic_dropped >= 0.9 and row.clean_kept >= 0.98 for row in rows
    ), rows
