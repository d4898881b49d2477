"""Score document quality with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels are document-level, but low quality may come from only a few passages. The network encodes every passage
and learns its attention weight from the document labels alone.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillwatch.llm.corpus import SampleLimits, map_texts, select_texts
from tillwatch.llm.kernels.arrays import (
    lengths_to_offsets,
    from_binary_array,
    offsets_to_positions,
)
from tillwatch.llm.kernels.attention import (
    FEATURE_COUNT,
    AttentionNetwork,
    describe_passages,
)
from tillwatch.llm.kernels.learning import Adam, Weights

_SCORE_SCHEMA = (
    "doc_id long, score double, n_passages long, key_passage long, key_attention double"
)

_ENCODING_SIZE, _ATTENTION_SIZE = 16, 8
_BATCH_DOCUMENTS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 3e-4
# Prevents standardization from amplifying features with near-zero variance in the sample.
_MIN_SCALE = 0.05


def train_quality_network(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    words_per_passage: int = 64,
    steps: int = 800,
) -> AttentionNetwork:
    """Train the network on a bounded sample of whole documents, where `label` is 1 for high quality and 0 for low.

    Training is deterministic for a given sample. Without labels, the network scores every text 0.5.
    """
    extract_features = partial(describe_passages, words_per_passage)
    train_data = map_texts(
        sample_limits.draw(documents, labels),
        extract_features,
        "doc_id long, label int, features binary",
    )
    train_data = train_data.toArrow().sort_by("doc_id")
    rng = np.random.default_rng(0)
    if not len(train_data):
        return AttentionNetwork(
            words_per_passage,
            np.zeros(FEATURE_COUNT),
            np.ones(FEATURE_COUNT),
            _init_weights(rng),
        )

    features, offsets = from_binary_array(train_data["features"].combine_chunks(), "f4")
    features = features.reshape(-1, FEATURE_COUNT)
    offsets = offsets // FEATURE_COUNT
    passage_counts = np.diff(offsets)
    targets = train_data["label"].to_numpy() > 0
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0, dtype=float) + _MIN_SCALE
    network = AttentionNetwork(words_per_passage, mean, scale, _init_weights(rng))
    optimizer = Adam(network.weights, _LEARNING_RATE)
    for batch in rng.integers(len(train_data), size=(steps, _BATCH_DOCUMENTS)):
        batch_offsets = lengths_to_offsets(passage_counts[batch])
        passage_indices = np.repeat(
            offsets[batch], passage_counts[batch]
        ) + offsets_to_positions(batch_offsets)
        gradients = network.gradients(
            features[passage_indices], batch_offsets, targets[batch]
        )
        optimizer.step(
            {
                name: grad + _WEIGHT_DECAY * network.weights[name]
                for name, grad in gradients.items()
            }
        )
    return network


def score_quality(documents: DataFrame, network: AttentionNetwork) -> DataFrame:
    """Score each document over all of its `n_passages`, without a shuffle.

    `score` is the probability that the document is high quality. `key_passage` is the passage with the highest
    attention weight (the first on ties), and `key_attention` is that weight. A null or empty text is scored as one
    empty passage. Each row is scored independently, including duplicates and null IDs.
    """
    return map_texts(select_texts(documents), network.score, _SCORE_SCHEMA)


def _init_weights(rng: np.random.Generator) -> Weights:
    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(size=shape) / np.sqrt(shape[0])

    return {
        "encoder": init_layer(FEATURE_COUNT, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "content": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_layer(_ENCODING_SIZE, _ATTENTION_SIZE),
        "salience": init_layer(_ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }
