"""Toxicity scoring with identity-term bias mitigation.

Abusive text often names its target, so a naive classifier learns that identity terms themselves are toxic.
Counterfactual logit pairing (Garg et al., 2019) prevents this: each labelled sentence that mentions a group is paired
with a counterfactual that mentions another, and the difference between their logits is penalized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.llm.corpus import SampleLimits, map_texts, select_texts
from tillwatch.llm.kernels.arrays import mark_run_starts
from tillwatch.llm.kernels.cues import HashedFeatureClassifier, count_cues
from tillwatch.llm.kernels.learning import Adam, sigmoid

# Lowercase identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

_EXAMPLE_SCHEMA = "doc_id long, label long, pair long, side long, columns array<int>, values array<double>"

# Minimum log-likelihood ratio for a feature to be considered.
_MIN_EVIDENCE = 2.0
# L1 and L2 regularization strengths, relative to the loss summed over all examples.
_L1, _L2 = 0.3, 0.02
_STEPS, _LEARNING_RATE = 600, 0.05


class _SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def of(cls, examples: pa.Table) -> _SparseMatrix:
        """Build a matrix with one row per `doc_id` and `pair`: the first side's features minus the second's."""
        is_row_start = mark_run_starts(
            examples["doc_id"].to_numpy(), examples["pair"].to_numpy()
        )
        sizes = pc.list_value_length(examples["columns"]).to_numpy()
        columns, values = (
            pc.list_flatten(examples[name]).to_numpy() for name in ("columns", "values")
        )
        signs = np.repeat(examples["side"].to_numpy(), sizes)
        return cls(
            np.repeat(np.cumsum(is_row_start) - 1, sizes),
            columns,
            values * signs,
            is_row_start.sum(),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], n_columns)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    pairing: float = 5.0,
    identities: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_features: int = 5_000,
) -> HashedFeatureClassifier:
    """Fit the model to a bounded sample of whole documents, where `label` is 1 for toxic and 0 for non-toxic.

    `pairing` weights the squared logit difference of each counterfactual pair relative to one document's log loss.
    The model uses the `max_features` words and stems most predictive of toxicity. Weights are non-negative, so
    padding abuse with harmless text can't lower its score. Without labels, every text scores 0.5.
    """
    sample_df = sample.draw(documents, labels)
    features = _select_predictive_cues(sample_df, max_features)
    model = HashedFeatureClassifier(features, np.zeros(len(features)), 0.0)
    examples = map_texts(
        sample_df, partial(model.examples, identities), _EXAMPLE_SCHEMA
    ).toArrow()
    return _fit(
        model,
        examples.sort_by([(name, "ascending") for name in ("doc_id", "pair", "side")]),
        pairing,
    )


def score_toxicity(documents: DataFrame, model: HashedFeatureClassifier) -> DataFrame:
    """Compute each document's toxicity probability as `score` from its full text, without a shuffle.

    A null or empty text has no features and gets the lowest score. Rows are scored independently, including
    duplicates and rows with a null id.
    """
    return map_texts(select_texts(documents), model.score, "doc_id long, score double")


def _select_predictive_cues(sample_df: DataFrame, max_features: int) -> np.ndarray:
    """Select features whose toxicity rate significantly exceeds the base rate, highest log-likelihood ratio first."""
    base_rate = F.lit(sample_df.agg(F.avg(F.signum("label"))).first()[0]).cast("double")
    counts_df = map_texts(
        sample_df, count_cues, "cue long, texts long, toxic long", 2 << 20
    )
    counts_df = counts_df.groupBy("cue").agg(
        *alias_columns(texts=F.sum("texts"), rate=F.sum("toxic") / F.sum("texts"))
    )
    rate = F.col("rate")
    outcomes = [(rate, base_rate), (1 - rate, 1 - base_rate)]
    kl_divergence = sum(
        F.zeroifnull(observed * F.ln(F.try_divide(observed, expected)))
        for observed, expected in outcomes
    )
    log_likelihood_ratio = F.col("texts") * kl_divergence
    predictive_df = counts_df.filter(
        (rate > base_rate) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    ).orderBy(log_likelihood_ratio.desc(), "cue")
    return predictive_df.select("cue").limit(max_features).toArrow()["cue"].to_numpy()


def _fit(
    model: HashedFeatureClassifier, examples: pa.Table, pairing: float
) -> HashedFeatureClassifier:
    doc_examples = examples.filter(pc.field("pair") == 0)
    doc_matrix = _SparseMatrix.of(doc_examples)
    pair_matrix = _SparseMatrix.of(examples.filter(pc.field("pair") > 0))
    is_toxic = doc_examples["label"].to_numpy() > 0
    weights = model.weights.copy()
    bias = np.array([model.bias])
    optimizer = Adam({"weights": weights, "bias": bias}, _LEARNING_RATE)
    for _ in range(_STEPS):
        errors = sigmoid(doc_matrix.times(weights) + bias) - is_toxic
        pairing_gradient = (
            2
            * pairing
            * pair_matrix.transposed_times(pair_matrix.times(weights), len(weights))
        )
        gradient = (
            doc_matrix.transposed_times(errors, len(weights))
            + pairing_gradient
            + _L1
            + 2 * _L2 * weights
        )
        optimizer.step({"weights": gradient, "bias": errors.sum(keepdims=True)})
        np.maximum(weights, 0, out=weights)
    return replace(model, weights=weights, bias=float(bias[0]))
