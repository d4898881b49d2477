"""Interpretable quality rules, learned from labelled documents and applied as one Spark conditional expression.

The learner is sequential covering with incremental reduced-error pruning (Fürnkranz and Widmer, 1994): it grows
a conjunction of thresholds on two thirds of the examples, prunes it on the remaining third, removes the covered
examples, and repeats until a rule fails the coverage or precision checks.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import SampleLimits
from tillwatch.llm.text_statistics import RATIO_FEATURES, compute_text_statistics

FEATURES = (*RATIO_FEATURES, "n_words")

_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, statistics: Examples | DataFrame) -> np.ndarray | Column:
        values = statistics[self.feature]
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds that rejects documents matching all of them."""

    thresholds: tuple[Threshold, ...]

    def holds(self, statistics: Examples | DataFrame) -> np.ndarray | Column:
        return reduce(
            operator.and_,
            (threshold.holds(statistics) for threshold in self.thresholds),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    least_cover: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rejection rules, each covering at least `least_cover` documents with `label` 0.

    Rules are fitted on the documents in a bounded sample that pass the fixed rules. Returns an empty list if
    there are no labels or only one class.
    """
    evaluated_df = apply_rules(sample_limits.draw(documents, labels), [], ["label"])
    rows = evaluated_df.select(
        "kept", F.xxhash64("doc_id"), "carried.label", *FEATURES
    ).collect()
    rows = sorted(row[1:] for row in rows if row.kept)
    _, label, *features = np.array(rows, float).reshape(-1, len(FEATURES) + 2).T
    return fit_sequential_covering(
        dict(zip(FEATURES, features)), label == 0, least_cover
    )


def apply_rules(
    documents: DataFrame, rules: Sequence[Rule], carry: Sequence[str] = ()
) -> DataFrame:
    """Return each document's text statistics, its first matching rule (`rejected_by`) and a `kept` flag.

    Two fixed rules run before the learned ones, and `base_failed` is true if either matches: fewer than 10
    words (including null and empty text), or over 20% of the words in repeats. Rows are evaluated independently,
    so duplicate rows and rows with null ids are handled like any other.
    """
    statistics_df = compute_text_statistics(documents, carry)
    too_short = F.col("n_words") < _MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > _MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    reason = F.when(too_short, "too short").when(repetitive, "repetitive")
    for rule in rules:
        reason = reason.when(rule.holds(statistics_df), str(rule))
    evaluated_df = statistics_df.withColumns(
        {"base_failed": too_short | repetitive, "rejected_by": reason}
    )
    return evaluated_df.withColumn("kept", F.isnull("rejected_by"))


def fit_sequential_covering(
    examples: Examples, is_junk: np.ndarray, least_cover: int
) -> list[Rule]:
    """Fit rules that cover the examples labelled as junk. The examples should be in random order."""
    rules, uncovered = [], np.ones(len(is_junk), bool)
    prune_mask = np.arange(len(is_junk)) % 3 == 0
    while thresholds := _grow_rule(examples, is_junk, uncovered & ~prune_mask):
        rule = _prune_rule(thresholds, examples, is_junk, uncovered & prune_mask)
        covered = uncovered & rule.holds(examples)
        true_positives = (covered & is_junk).sum()
        false_positives = (covered & ~is_junk).sum()
        if (
            true_positives < max(least_cover, false_positives + 1)
            or _score_rule(covered & prune_mask, is_junk) < 0
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    examples: Examples, is_junk: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add the highest-gain threshold until only junk is covered or no threshold has positive gain."""
    thresholds = []
    while (covered & is_junk).any() and (covered & ~is_junk).any():
        candidates = (
            _find_best_threshold(name, values[covered], is_junk[covered])
            for name, values in examples.items()
        )
        gain, threshold = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = covered & threshold.holds(examples)
    return thresholds


def _find_best_threshold(
    feature: str, values: np.ndarray, is_junk: np.ndarray
) -> tuple[float, Threshold | None]:
    """Return the FOIL gain and threshold of the best split between adjacent feature values."""
    unique_values, bin_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    junk_below = np.bincount(bin_indices, is_junk).cumsum()[:-1]
    total_below = np.bincount(bin_indices).cumsum()[:-1]
    true_positives = np.stack([junk_below, is_junk.sum() - junk_below])
    coverage = np.stack([total_below, len(is_junk) - total_below])
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / coverage / is_junk.mean()
    )
    above, split_index = np.unravel_index(gains.argmax(), gains.shape)
    return gains.max(), Threshold(
        feature, bool(above), float(unique_values[split_index : split_index + 2].mean())
    )


def _prune_rule(
    thresholds: list[Threshold],
    examples: Examples,
    is_junk: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Keep the prefix of `thresholds` that scores best on held-out examples, preferring the shortest on ties."""
    candidates = (
        Rule(tuple(thresholds[:length])) for length in range(1, len(thresholds) + 1)
    )
    return max(
        candidates,
        key=lambda rule: _score_rule(prune_mask & rule.holds(examples), is_junk),
    )


def _score_rule(covered: np.ndarray, is_junk: np.ndarray) -> float:
    """Score a rule from -1 (covers only good examples) to 1 (covers only junk)."""
    return (2 * (covered & is_junk).sum() - covered.sum()) / max(covered.sum(), 1)
