"""Readable quality rules, learned as a decision list by sequential covering (Cohen, ICML 1995).

A rule is grown on two thirds of the labelled rows, one threshold at a time, and pruned on the
rest. The rows that it covers are set aside and the next rule is learned. The finished list is one
`CASE WHEN` expression over `text_statistics`, so applying it runs no Python on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.documents import sample_labelled_rows, resolve_labels
from duebook.llm.text_statistics import FEATURES

# Whatever is learned, a text fails with fewer words or a larger percentage of them in repeats.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Threshold:
    """The test whether a feature lies above a value or, if not `above`, at or below it."""

    feature: str
    above: bool
    value: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        """The test on the feature's column, or on an array of its values."""
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctions of thresholds. The first that holds rejects a document."""

    rules: tuple[tuple[Threshold, ...], ...]

    def first_match(self) -> Column:
        """The wording of the first rule that a row of statistics meets, or null."""
        cases = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            tests = [threshold.holds(F.col(threshold.feature)) for threshold in rule]
            cases = cases.when(reduce(and_, tests), " AND ".join(map(str, rule)))
        return cases


def learn_decision_list(
    statistics: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    max_training_rows: int = 50_000,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that cover the documents whose `quality` in `labels` is 0.

    Null labels and ids are left out, and conflicting labels vote. Without any bad document the
    list is empty. Ties between thresholds go to the earlier feature.

    Args:
        max_training_rows: The bound on the sample of labelled rows that is brought to one place.
        min_precision: The share of the remaining rows under a rule that must be bad.
        min_support: How many of the remaining bad rows a rule must cover.
    """
    bad_labels = resolve_labels(labels, is_bad=F.col("quality") == 0)
    sample = sample_labelled_rows(
        statistics.select("doc_id", *features), bad_labels, max_training_rows
    )
    for_pruning = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    rows = sample.select(*features, "is_bad", for_pruning).collect()
    kinds = [
        *[(name, float) for name in features],
        ("is_bad", bool),
        ("for_pruning", bool),
    ]
    remaining = np.array(list(map(tuple, rows)), kinds)

    rules = []
    while rule := _grow_rule(remaining[~remaining["for_pruning"]], features):
        rule = _prune_rule(rule, remaining[remaining["for_pruning"]])
        covered = _coverage_mask(rule, remaining)
        n_bad = remaining["is_bad"][covered].sum()
        if n_bad < max(min_support, min_precision * covered.sum()):
            break
        rules.append(rule)
        remaining = remaining[~covered]
    return DecisionList(tuple(rules))


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `base_failed`, the first learned `rule` that rejects, if any, and the verdict `kept`.

    A null or empty text has no words, so it fails the base rules.
    """
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    judged = statistics.withColumns(
        {"base_failed": base_failed, "rule": rules.first_match()}
    )
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def _coverage_mask(rule: Sequence[Threshold], rows: np.ndarray) -> np.ndarray:
    return reduce(
        and_, (threshold.holds(rows[threshold.feature]) for threshold in rule)
    )


def _grow_rule(rows: np.ndarray, features: Sequence[str]) -> tuple[Threshold, ...]:
    """Add the most informative threshold until only bad rows are covered or none helps."""
    rule = []
    while rows["is_bad"].any() and not rows["is_bad"].all():
        splits = [
            _find_best_split(rows, name, above)
            for name in features
            for above in (True, False)
        ]
        gain, threshold = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        rule.append(threshold)
        rows = rows[_coverage_mask([threshold], rows)]
    return tuple(rule)


def _find_best_split(
    rows: np.ndarray, feature: str, above: bool
) -> tuple[float, Threshold | None]:
    """The threshold on one side of a feature with the highest FOIL gain, and that gain."""
    order = np.argsort(-rows[feature] if above else rows[feature])
    values = rows[feature][order]
    n_bad = np.cumsum(rows["is_bad"][order])
    cuts = np.flatnonzero((values[1:] != values[:-1]) & (n_bad[:-1] > 0))
    if not len(cuts):
        return 0.0, None
    gains = n_bad[cuts] * np.log2(n_bad[cuts] * len(rows) / ((cuts + 1) * n_bad[-1]))
    cut = cuts[gains.argmax()]
    return gains.max(), Threshold(
        feature, above, _round_between(*sorted(values[cut : cut + 2]))
    )


def _round_between(low: float, high: float) -> float:
    """The number with the fewest digits in the middle half of a gap."""
    middle = (low + high) / 2
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - middle) <= (high - low) / 4)


def _prune_rule(rule: tuple[Threshold, ...], rows: np.ndarray) -> tuple[Threshold, ...]:
    """The shortest beginning of a rule that does best on rows it was not grown on."""

    def worth(length: int) -> int:
        is_bad = rows["is_bad"][_coverage_mask(rule[:length], rows)]
        return is_bad.sum() - (~is_bad).sum()

    return rule[: max(range(1, len(rule) + 1), key=worth)]
