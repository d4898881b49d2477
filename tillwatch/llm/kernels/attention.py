"""Passage feature extraction and a gated-attention network that pools passages into a document score."""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm.kernels.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mark_run_starts,
    offsets_to_positions,
    offsets_to_row_indices,
)
from tillwatch.llm.kernels.learning import Weights, sigmoid
from tillwatch.llm.kernels.words import (
    CASE_PRESERVING_TABLE,
    TokenizedTexts,
    hash_ngrams,
)

# Character classes to count. Unlisted bytes fall into one extra class and are treated as letters.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    ".!?",
    ",;:",
    "\"'()-",
    "|<>[]{}=/\\_",
    "#*$%&@^~+`",
)
_CLASS_BY_CHAR = {
    char: class_id for class_id, chars in enumerate(_CHAR_CLASSES) for char in chars
}
_CLASS_BY_BYTE = bytes(
    _CLASS_BY_CHAR.get(chr(code), len(_CHAR_CLASSES)) for code in range(256)
)
_LENGTH_BUCKETS = np.searchsorted([1, 2, 3, 5, 8, 12, 20], np.arange(22))
_REPEAT_NGRAM_SIZES = (1, 2, 5)

FEATURE_COUNT = (
    (len(_CHAR_CLASSES) + 1) + (_LENGTH_BUCKETS[-1] + 1) + len(_REPEAT_NGRAM_SIZES) + 2
)


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's offsets into it.

    Each text is split evenly into the fewest passages of at most `passage_words` words; a text with no words gets one
    empty passage. Features are log-scaled rates of character classes, word lengths and repeats, plus the word count.
    """
    words = TokenizedTexts(texts, CASE_PRESERVING_TABLE)
    n_passages = np.maximum(-(-words.counts // passage_words), 1)
    offsets = lengths_to_offsets(n_passages)
    doc_idx = offsets_to_row_indices(offsets)
    positions = offsets_to_positions(offsets)
    word_offsets = np.append(
        words.bounds[doc_idx]
        + positions * words.counts[doc_idx] // n_passages[doc_idx],
        len(words.starts),
    )
    passage_by_word = offsets_to_row_indices(word_offsets)
    word_counts = np.diff(word_offsets)

    def histogram(
        passage_idx: np.ndarray, bin_idx: np.ndarray | int, n_bins: int
    ) -> np.ndarray:
        return np.bincount(
            passage_idx * n_bins + bin_idx, minlength=len(doc_idx) * n_bins
        ).reshape(-1, n_bins)

    def count_repeated_ngrams(width: int) -> np.ndarray:
        keys = passage_by_word << 32 | hash_ngrams(words.hashes, width).astype(
            np.uint32
        )
        keys = np.sort(keys[words.window_starts(width)])
        return histogram(keys[~mark_run_starts(keys)] >> 32, 0, 1)

    byte_starts = np.where(
        positions > 0,
        np.append(words.starts, 0)[word_offsets[:-1]],
        words.text_starts[doc_idx],
    )
    passage_by_byte = offsets_to_row_indices(
        np.append(byte_starts, words.text_starts[-1])
    )
    char_classes = np.frombuffer(
        words.data.tobytes().translate(_CLASS_BY_BYTE), np.uint8
    )[1 : words.text_starts[-1]]
    counts = [
        histogram(passage_by_byte, char_classes, len(_CHAR_CLASSES) + 1),
        histogram(
            passage_by_word,
            _LENGTH_BUCKETS.take(words.lengths, mode="clip"),
            _LENGTH_BUCKETS[-1] + 1,
        ),
        histogram(
            passage_by_word[~mark_run_starts(words.hashes, passage_by_word)], 0, 1
        ),
        *map(count_repeated_ngrams, _REPEAT_NGRAM_SIZES),
    ]
    rates = np.hstack(counts) / np.maximum(word_counts, 1)[:, None]
    return np.log1p(np.column_stack([rates, word_counts])).astype(np.float32), offsets


def describe_passages(passage_words: int, rows: pa.RecordBatch) -> dict:
    features, offsets = extract_passage_features(rows["text"], passage_words)
    packed = to_binary_array(features.ravel(), offsets * FEATURE_COUNT)
    return {"doc_id": rows["doc_id"], "label": rows["label"], "features": packed}


class _Activations(NamedTuple):
    """Forward-pass activations. Fields through `attention` have one row per passage; the rest, one per document."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Gated-attention classifier. h = tanh(E x + b) encodes each passage, softmax(u . (tanh(V h) * sigmoid(U h)))
    gives the attention weights within a document, and a logistic unit scores the weighted sum of the encodings.
    """

    passage_words: int
    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    def score(self, rows: pa.RecordBatch) -> dict:
        features, offsets = extract_passage_features(rows["text"], self.passage_words)
        activations = self.forward(features, offsets)
        top_passages = np.lexsort(
            (-activations.attention, offsets_to_row_indices(offsets))
        )[offsets[:-1]]
        return {
            "doc_id": rows["doc_id"],
            "score": activations.score,
            "n_passages": np.diff(offsets),
            "key_passage": top_passages - offsets[:-1],
            "key_attention": activations.attention[top_passages],
        }

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> _Activations:
        weights = self.weights
        starts = offsets[:-1]
        doc_idx = offsets_to_row_indices(offsets)
        inputs = (features - self.centre) / self.scale
        encoded = np.tanh(inputs @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["salience"]
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[doc_idx]
        )
        attention /= np.add.reduceat(attention, starts)[doc_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        score = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _Activations(inputs, encoded, content, gate, attention, pooled, score)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Return the gradients of the mean per-document cross-entropy loss with respect to the weights."""
        weights = self.weights
        doc_idx = offsets_to_row_indices(offsets)
        activations = self.forward(features, offsets)
        d_logit = (activations.score - labels) / len(labels)
        weighted_d_logit = d_logit[doc_idx] * activations.attention
        d_attn_logits = weighted_d_logit * (
            (activations.encoded - activations.pooled[doc_idx]) @ weights["output"]
        )
        gated_grad = np.outer(d_attn_logits, weights["salience"]) * activations.gate
        d_content = gated_grad * (1 - activations.content**2)
        d_gate = gated_grad * activations.content * (1 - activations.gate)
        d_encoded = (
            np.outer(weighted_d_logit, weights["output"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoder = d_encoded * (1 - activations.encoded**2)
        return {
            "encoder": activations.inputs.T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": activations.encoded.T @ d_content,
            "gate": activations.encoded.T @ d_gate,
            "salience": (activations.content * activations.gate).T @ d_attn_logits,
            "output": activations.pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }
