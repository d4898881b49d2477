"""Build and traverse the part of a backoff n-gram automaton that is reachable from one block of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillwatch.llm.kernels.arrays import lengths_to_offsets, offsets_to_positions
from tillwatch.llm.kernels.words import LOWER_CASE_TABLE, TokenizedTexts, hash_ngrams

# Marks the beginning (BOS) and end (EOS) of each text. Only EOS counts as a token; BOS is context only.
_BOUNDARY_TOKEN = np.uint64(0)
_ROOT_STATE = 0
_TOKENS_PER_LANE = 128


@dataclass(frozen=True)
class DirichletSmoothing:
    """Dirichlet smoothing: P(w | h) = (c(hw) + a * P(w | h')) / (c(h) + a), where h' is h without its oldest word.

    The prior mass is a = strength * c(h) ** growth, because the number of distinct words that follow a
    context grows as a power of its count. Unigrams use add-one smoothing.
    """

    strength: float = 4.0
    growth: float = 0.75

    def backoff_share(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the backoff weight a / (c + a), which is 1 for an unseen context."""
        return self.strength / (
            context_counts ** (1 - self.growth) * (context_counts > 0) + self.strength
        )


class TokenStream:
    """A block's texts concatenated into one stream of token hashes, with boundary tokens around each text."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts, LOWER_CASE_TABLE)
        self.bounds = lengths_to_offsets(words.counts + 2)
        self.places = offsets_to_positions(self.bounds)
        self.hashes = np.full(self.bounds[-1], _BOUNDARY_TOKEN)
        self.hashes[np.arange(len(words.rows)) + 2 * words.rows + 1] = words.hashes

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hash keys of all n-grams of the given order."""
        ends = np.flatnonzero(self.places >= order - 1)
        return ends, hash_ngrams(self.hashes, order)[ends - (order - 1)]


def gram_entries(order: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a key and count for each n-gram in a block. The count is 1 in training texts and 0 otherwise."""
    tokens = TokenStream(rows["text"])
    ends, keys = tokens.grams(order)
    is_training = np.repeat(
        rows["training"].to_numpy(zero_copy_only=False), np.diff(tokens.bounds)
    )
    return keys, (is_training & (tokens.places > 0))[ends]


class NgramAutomaton:
    """Backoff automaton with one state per context and one arc per n-gram seen in training.

    A state with no arc for the next token follows its failure arc, which drops the oldest context word and applies
    the backoff weight. The root has an arc for every word in the block; out-of-vocabulary words loop back to it.
    """

    def __init__(
        self,
        tokens: TokenStream,
        counts: tuple[np.ndarray, ...],
        word_mass: int,
        smoothing: DirichletSmoothing,
    ):
        self._order = len(counts)
        self._places = tokens.places
        self.symbols = np.unique(tokens.hashes, return_inverse=True)[1]
        self._alphabet = len(counts[0])

        # The root and all n-grams share one id sequence, and each state uses the id of its n-gram.
        order_offsets = lengths_to_offsets([1, *map(len, counts)])
        count = np.concatenate([[0], *counts])
        source, symbol, self._failure = np.zeros((3, len(count)), np.int32)
        symbol[1 : order_offsets[2]] = np.arange(self._alphabet)
        probability = (count + 1) / word_mass
        backoff_weights = smoothing.backoff_share(count[: order_offsets[-2]])

        ngram_by_end = self.symbols + 1
        for order in range(2, self._order + 1):
            ends, keys = tokens.grams(order)
            ngram_ids = np.unique(keys, return_inverse=True)[1] + order_offsets[order]
            source[ngram_ids], symbol[ngram_ids], self._failure[ngram_ids] = (
                ngram_by_end[ends - 1],
                self.symbols[ends],
                ngram_by_end[ends],
            )
            ngram_by_end[ends] = ngram_ids
            current = slice(order_offsets[order], order_offsets[order + 1])
            backoff = backoff_weights[source[current]]
            frequency = count[current] / np.maximum(count[source[current]], 1)
            probability[current] = (1 - backoff) * frequency + backoff * probability[
                self._failure[current]
            ]

        arcs = np.flatnonzero((count > 0) | (source == _ROOT_STATE))[1:]
        self._arcs = pd.Index(
            source[arcs].astype(np.int64) * self._alphabet + symbol[arcs]
        )
        self._arc_weight = np.log10(probability[arcs])
        self._arc_target = np.where(
            (arcs < order_offsets[-2]) & (count[arcs] > 0), arcs, self._failure[arcs]
        )
        self._failure_weight = np.log10(backoff_weights)

    def traverse(self) -> np.ndarray:
        """Return the log10 probability of each token, computed in a single left-to-right pass.

        The stream is split into vectorized lanes that advance in lockstep. A state depends only on the last
        order - 1 tokens, so each lane starts that many tokens early to be in the correct state at its first token.
        """
        starts = np.arange(0, len(self.symbols), _TOKENS_PER_LANE)
        states = np.full(len(starts), _ROOT_STATE)
        weights = []
        for step in range(1 - self._order, _TOKENS_PER_LANE):
            token_idx = np.clip(starts + step, 0, len(self.symbols) - 1)
            is_text_start = self._places[token_idx] == 0
            states[is_text_start] = _ROOT_STATE
            weights.append(
                np.where(
                    is_text_start, 0, self._advance(states, self.symbols[token_idx])
                )
            )
        return np.column_stack(weights[-_TOKENS_PER_LANE:]).ravel()[: len(self.symbols)]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state on its symbol in place, and return the total weight of the arcs each one followed."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._alphabet + symbols[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._arc_weight[arcs]
            states[matched] = self._arc_target[arcs]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure[states[pending]]
        return weights


def score_block(
    word_mass: int,
    smoothing: DirichletSmoothing,
    rows: pa.RecordBatch,
    *counts: np.ndarray,
) -> dict:
    tokens = TokenStream(rows["text"])
    automaton = NgramAutomaton(tokens, counts, word_mass, smoothing)
    word_counts = counts[0][automaton.symbols]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.where(tokens.places > 0, values, 0), tokens.bounds[:-1]
        )

    return {
        "doc_id": rows["doc_id"],
        "training": rows["training"],
        "n_tokens": np.diff(tokens.bounds) - 1,
        "n_known": sum_per_text(word_counts > 0),
        "unigram_score": sum_per_text(np.log10((word_counts + 1) / word_mass)),
        "score": sum_per_text(automaton.traverse()),
    }
