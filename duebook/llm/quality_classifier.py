"""A quality filter that combines text classifier scores with site-level priors.

For each defect, a classifier gives the log-likelihood ratio of the text. Prior odds are estimated
from other documents with the same host and path using hierarchical empirical Bayes. A borderline
page is thus dropped on a spam site and kept on a good one, while a new site falls back to the
corpus-wide prior.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import Columns, map_texts
from duebook.llm.documents import (
    sample_labelled_rows,
    row_key,
    resolve_labels,
    anti_join_by_row_key,
)
from duebook.llm.sample_copies import deduplicate_sample
from duebook.llm.site_priors import with_site_rates
from duebook.llm.text_classifier import (
    TextClassifier,
    TextFeatures,
    train_text_classifier,
)
from duebook.operators.skew import lookup_join, get_shuffle_partitions
from duebook.sources.scratch import materialize, scratch_scope


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Column],
    host: Column,
    path: Column,
    *,
    max_risk: float = 0.5,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Train on `labels` and estimate the probability of each defect for every document.

    Null labels and ids are excluded from training, and conflicting labels are resolved by vote. A
    defect with no examples has probability 0. Null text is treated as empty, and a null host or
    path as unknown. A document's own label affects its score only through the fitted classifier.

    Exact and near duplicates with the same labels count once in training. Every word and stem
    significantly associated with a defect gets a weight.

    Args:
        defects: Mapping from defect name to the predicate on `labels` that identifies it.
        host, path: Expressions over `docs` giving each document's site and site section.
        max_risk: A document is kept if no defect probability exceeds this threshold.
        max_training_rows: Maximum number of labelled documents sampled to fit the classifiers.
            Site rates are computed over all documents and labels.

    Returns:
        One row per input row: `key`, `doc_id` and `kept`; and for each defect, `<name>_risk` with
        the underlying `<name>_evidence`, `<name>_host_rate` and `<name>_path_rate`.
    """
    with scratch_scope(docs.sparkSession) as materialize_result:
        resolved_labels = materialize(resolve_labels(labels, **defects), "labels")
        classifiers = _train_classifiers(docs, resolved_labels, max_training_rows)
        texts = docs.select(
            row_key(), "doc_id", host.alias("host"), path.alias("path"), "text"
        )
        scored_docs = materialize(_with_evidence(texts, classifiers), "evidence")
        docs_with_rates = with_site_rates(
            _with_outcomes(scored_docs, resolved_labels),
            list(defects),
            spread_by=["key"],
        )

        risks = {
            f"{name}_risk": _posterior_probability(
                F.col(f"{name}_path_rate"), F.col(f"{name}_evidence")
            )
            for name in defects
        }
        is_kept = reduce(and_, (F.col(risk) <= max_risk for risk in risks)).alias(
            "kept"
        )
        suffixes = ("risk", "evidence", "host_rate", "path_rate")
        detail_columns = [f"{name}_{suffix}" for name in defects for suffix in suffixes]
        return materialize_result(
            docs_with_rates.withColumns(risks).select(
                "key", "doc_id", is_kept, *detail_columns
            ),
            "quality",
        )


def drop_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the documents rejected by `classify_quality`, preserving all columns."""
    return anti_join_by_row_key(docs, verdicts.where(~F.col("kept")))


def _train_classifiers(
    docs: DataFrame, resolved_labels: DataFrame, max_rows: int
) -> dict[str, TextClassifier]:
    """Train one classifier per label column on a deduplicated sample.

    Without deduplication, every word of a duplicated document would look predictive.
    """
    label_columns = resolved_labels.columns[1:]
    with scratch_scope(docs.sparkSession):
        raw_sample = sample_labelled_rows(
            docs.select("doc_id", "text"), resolved_labels, max_rows
        )
        deduplicated = deduplicate_sample(
            materialize(raw_sample, "drawn-sample"), label_columns
        )
        repartitioned = deduplicated.repartition(get_shuffle_partitions(docs), "text")
        sample = materialize(repartitioned, "training-sample")
        return {name: train_text_classifier(sample, name) for name in label_columns}


def _with_evidence(
    texts: DataFrame, classifiers: Mapping[str, TextClassifier]
) -> DataFrame:
    def score_batch(batch_texts: pa.StringArray) -> Columns:
        features = TextFeatures(batch_texts)
        return [classifier.evidence(features) for classifier in classifiers.values()]

    return map_texts(
        texts, score_batch, ", ".join(f"{name}_evidence double" for name in classifiers)
    )


def _with_outcomes(scored_docs: DataFrame, resolved_labels: DataFrame) -> DataFrame:
    """Add outcomes for site rate estimation: the label, or else the text-based probability."""
    label_columns = resolved_labels.columns[1:]
    base_rates = resolved_labels.agg(
        *[(F.count_if(name) + 1) / (F.count(name) + 2) for name in label_columns]
    ).first()
    outcomes = {
        name: F.coalesce(
            F.col(name).cast("double"),
            _posterior_probability(rate, F.col(f"{name}_evidence")),
        )
        for name, rate in zip(label_columns, map(F.lit, base_rates))
    }
    labelled = lookup_join(
        scored_docs, resolved_labels, ["doc_id"], "left", spread_by=["key"]
    )
    return materialize(labelled.withColumns(outcomes), "outcomes")


def _posterior_probability(prior: Column, evidence: Column) -> Column:
    """Apply Bayes' rule to a prior probability and a log-likelihood ratio."""
    return prior / (prior + (1 - prior) * F.exp(-evidence))
