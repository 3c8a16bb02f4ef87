"""Detect text defects with logistic regression on shape features and cue words or stems."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import (
    Columns,
    to_numpy_mask,
    map_slices,
    map_texts,
    split_words,
    get_texts,
)
from duebook.llm.ragged import Ragged
from duebook.llm.shingles import shingle_sets

# Word classes whose proportions are used as features: contains a digit, contains a symbol, has
# repeated punctuation, has no letters or digits, and is all uppercase.
_WORD_CLASS_PATTERNS = (
    r"\pN",
    r"[\pS#*%&@\\]",
    r"[!?.]{2}",
    r"^[^\pL\pN]+$",
    r"^\P{Ll}*\p{Lu}\P{Ll}*$",
)
_SHORT_WORD_LENGTH = 3

# Prefix lengths used as stems alongside the full word, so inflected forms share features.
_TYPICAL_WORD_COUNT = (3, 5, 7)

# Cue counts are normalized by text length, since long texts contain some cues by chance. The scale
# factor is 1 for a text of this many words and approaches 2 for very short texts.
_TYPICAL_WORDS = 300

_RIDGE_PENALTY = 0.3
_TOLERANCE = 1e-6

# The Newton step solver stops once its squared residual has shrunk by this factor.
_STEP_TOLERANCE = 1e-8


class TextFeatures:
    """Classifier features for a batch of texts. `shape` has one dense feature row per text."""

    def __init__(self, texts: pa.StringArray):
        word_ids, vocabulary = split_words(texts)
        lengths = pc.utf8_length(vocabulary).to_numpy()
        word_features = [
            *[
                to_numpy_mask(pc.match_substring_regex(vocabulary, pattern))
                for pattern in _WORD_CLASS_PATTERNS
            ],
            lengths <= _SHORT_WORD_LENGTH,
            np.log1p(lengths),
        ]
        n_words = word_ids.sizes
        word_sets = word_ids.as_sets()
        n_distinct_trigrams = shingle_sets(
            Ragged(word_ids.values + 1, word_ids.offsets), 3
        ).sizes
        totals = [
            *[word_ids.looked_up(values).sums() for values in word_features],
            n_words - word_sets.sizes,
            np.maximum(n_words - 2 - n_distinct_trigrams, 0),
            np.minimum(pc.count_substring(texts, "\n").to_numpy(), n_words),
        ]
        ratios = np.column_stack(totals) / np.maximum(n_words, 1)[:, None]
        self.shape = np.column_stack([ratios, np.log1p(n_words)])
        self.cue_scale = 2 * _TYPICAL_WORDS / (_TYPICAL_WORDS + n_words)

        normalized_words = pc.utf8_trim(pc.utf8_lower(vocabulary), punctuation)
        full_words = pc.binary_join_element_wise(normalized_words, " ", "")
        stems = [
            pc.utf8_slice_codeunits(full_words, 0, length)
            for length in _TYPICAL_WORD_COUNT
        ]
        self._word_sets = word_sets
        self._forms = pa.concat_arrays([full_words, *stems])

    def distinct_forms(self) -> pa.Array:
        """Return the distinct words and stems in the batch. Full words have a trailing space."""
        return self._forms.unique()

    def present(self, terms: Sequence[str] | pa.Array) -> Ragged:
        """Return the indices of the `terms` in each text, repeated for each distinct matching word."""
        term_ids = (
            pc.index_in(self._forms, pa.array(terms, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        terms_per_word = 1 + len(_TYPICAL_WORD_COUNT)
        ids_by_word = term_ids.reshape(terms_per_word, -1).T.ravel()
        matches = Ragged(
            ids_by_word, np.arange(0, len(ids_by_word) + 1, terms_per_word)
        ).where(ids_by_word >= 0)
        return self._word_sets.expanded(matches)


@dataclass(frozen=True)
class TextClassifier:
    """Linear model for one defect. The bias excludes the prior log odds of the training sample.

    Shape features are clipped to the `shape_range` seen during training.
    """

    cues: Sequence[str] = ()
    cue_weights: np.ndarray | None = None
    shape_range: tuple[np.ndarray, np.ndarray] | None = None
    shape_weights: np.ndarray | None = None
    bias: float = 0.0

    def evidence(self, features: TextFeatures) -> np.ndarray:
        """Return each text's log likelihood ratio for the defect (-inf if trained on no positives)."""
        if self.shape_weights is None:
            return np.full(len(features.shape), -np.inf)
        cue_scores = features.present(self.cues).looked_up(self.cue_weights).sums()
        shape_scores = (
            features.shape.clip(*self.shape_range) * self.shape_weights
        ).sum(axis=1)
        return shape_scores + cue_scores * features.cue_scale + self.bias


def train_text_classifier(sample_df: DataFrame, label_col: str) -> TextClassifier:
    """Train a classifier to predict the boolean `label_col` from `text`.

    `sample_df` must be materialized and of bounded size.
    """
    labeled_df = sample_df.select(F.col(label_col).alias("label"), "text").dropna(
        subset="label"
    )
    n_rows, n_positive = labeled_df.agg(F.count("*"), F.count_if("label")).first()
    if not n_positive:
        return TextClassifier()
    cues = _select_cue_words(labeled_df, n_rows, n_positive)

    def extract_features(texts: pa.StringArray) -> Columns:
        features = TextFeatures(texts)
        return [
            list(features.shape),
            features.cue_scale,
            features.present(cues).to_arrow(),
        ]

    feature_schema = "shape array<double>, cue_scale double, cues array<int>"
    table = map_texts(labeled_df, extract_features, feature_schema).toArrow()
    shape_features = pc.list_flatten(table["shape"]).to_numpy().reshape(n_rows, -1)
    mean = shape_features.mean(axis=0)
    scale = np.maximum(shape_features.std(axis=0), 0.01)
    cue_matches = Ragged.from_arrow(table["cues"].combine_chunks())
    cue_scale = table["cue_scale"].to_numpy()
    packed_indices, counts = np.unique(
        cue_matches.owners << 32 | cue_matches.values, return_counts=True
    )
    row_indices, cue_indices = np.divmod(packed_indices, 2**32)

    # All cues share an additional weight, so rare cues borrow strength from frequent ones.
    dense = np.column_stack(
        [
            np.ones(n_rows),
            cue_matches.sizes * cue_scale,
            (shape_features - mean) / scale,
        ]
    )
    design = _Design(
        dense, len(cues), row_indices, cue_indices, counts * cue_scale[row_indices]
    )
    weights = _fit_logistic_regression(design, table["label"].to_numpy())
    (intercept, shared_cue_weight), standardized_weights, cue_weights = np.split(
        weights, [2, dense.shape[1]]
    )
    prior_log_odds = math.log((n_positive + 1) / (n_rows - n_positive + 1))
    bias = intercept - mean @ (standardized_weights / scale) - prior_log_odds
    shape_range = shape_features.min(axis=0), shape_features.max(axis=0)
    return TextClassifier(
        cues,
        cue_weights + shared_cue_weight,
        shape_range,
        standardized_weights / scale,
        float(bias),
    )


def _select_cue_words(labeled_df: DataFrame, n_rows: int, n_positive: int) -> list[str]:
    """Select terms associated with the positive label by a G-test corrected for multiple testing."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        features = TextFeatures(get_texts(batch))
        term_sets = features.present(terms := features.distinct_forms()).as_sets()
        positive_term_ids = term_sets.values[
            to_numpy_mask(batch["label"])[term_sets.owners]
        ]
        counts = [
            np.bincount(term_ids, minlength=len(terms))
            for term_ids in (term_sets.values, positive_term_ids)
        ]
        return [terms, *counts]

    def compute_deviance(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    doc_count = F.col("rows")
    positive_count = F.col("marked")
    base_rate = n_positive / n_rows
    g_statistic = compute_deviance(
        positive_count, doc_count * base_rate
    ) + compute_deviance(doc_count - positive_count, doc_count * (1 - base_rate))
    counts_df = (
        map_slices(labeled_df, count_terms, "word string, rows bigint, marked bigint")
        .groupBy("word")
        .agg(F.sum("rows").alias("rows"), F.sum("marked").alias("marked"))
        .where(positive_count > 1)
    )
    critical_value = 2 * F.log(counts_df.agg(F.count("rows")).scalar() + 1)
    significant_df = counts_df.where(
        (positive_count > doc_count * base_rate) & (g_statistic > critical_value)
    )
    return sorted(row.word for row in significant_df.select("word").collect())


@dataclass(frozen=True)
class _Design:
    """Design matrix: `dense` columns followed by one sparse column per cue, stored in COO format."""

    dense: np.ndarray
    n_cues: int
    rows: np.ndarray
    cues: np.ndarray
    values: np.ndarray

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row (`X @ weights`)."""
        dense_weights, cue_weights = np.split(weights, [self.dense.shape[1]])
        cue_sums = np.bincount(
            self.rows, self.values * cue_weights[self.cues], len(self.dense)
        )
        return np.einsum("ij,j->i", self.dense, dense_weights) + cue_sums

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column (`X.T @ weights`)."""
        cue_sums = np.bincount(self.cues, self.values * weights[self.rows], self.n_cues)
        return np.concatenate([np.einsum("ij,i->j", self.dense, weights), cue_sums])

    def squared(self) -> "_Design":
        """Return the element-wise square of the matrix."""
        return replace(self, dense=self.dense**2, values=self.values**2)


def _fit_logistic_regression(design: _Design, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized weights using Newton's method with a step-halving line search."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = design.row_sums(weights)
        return (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(design.dense.shape[1] + design.n_cues)
    while True:
        probabilities = (1 + np.tanh(design.row_sums(weights) / 2)) / 2
        gradient = design.column_sums(probabilities - labels) + _RIDGE_PENALTY * weights
        step = _newton_step(design, probabilities * (1 - probabilities), gradient)
        if gradient @ step < _TOLERANCE:
            return weights
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def _newton_step(
    design: _Design, variances: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, without materializing the Hessian."""
    diagonal = design.squared().column_sums(variances) + _RIDGE_PENALTY
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / diagonal
    error = initial_error = residual @ direction
    while error > _STEP_TOLERANCE * initial_error:
        hessian_product = (
            design.column_sums(variances * design.row_sums(direction))
            + _RIDGE_PENALTY * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return step
