"""Compute winnowing fingerprints of texts, along with their surrounding word context."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tillwatch.llm.kernels.arrays import to_list_array, matrix_to_list_array
from tillwatch.llm.kernels.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    hash_ngrams,
    sliding_minimum,
)

# Padding for positions outside a text. The two values differ so that a match cannot extend past a text boundary.
_BEYOND_DOCUMENT = np.uint64(0)
_BEYOND_ITEM = np.uint64(1)


@dataclass(frozen=True)
class Winnowing:
    """Selects as fingerprints the `gram`-word hashes that are the minimum of at least one `window`-word window."""

    window: int = 10
    gram: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must lie between 1 and window")

    def item_fingerprints(self, items: pa.RecordBatch) -> dict:
        """Return one row per fingerprint. An item shorter than the window gets one fingerprint of all its words."""
        words = TokenizedTexts(items["text"], ALPHANUMERIC_TABLE)
        fingerprints = [self._winnow(words)]
        for length in range(1, self.window):
            starts = words.bounds[:-1][words.counts == length]
            fingerprints.append((starts, hash_ngrams(words.hashes, length)[starts]))
        starts, hashes = map(np.concatenate, zip(*fingerprints))
        row_idx = words.rows[starts]
        return {
            "item_id": items["item_id"].take(row_idx),
            "needed": np.minimum(words.counts[row_idx], self.window),
            "seed": self._seeds(words, starts, hashes, _BEYOND_ITEM),
        }

    def document_seeds(
        self, bitmap: Broadcast, short_lengths: Sequence[int], rows: pa.RecordBatch
    ) -> dict:
        """Return each document's fingerprints, prefiltered against the broadcast bitmap of item fingerprints."""
        words = TokenizedTexts(rows["text"], ALPHANUMERIC_TABLE)
        fingerprints = [self._winnow(words)]
        for length in short_lengths:
            starts = words.window_starts(length)
            fingerprints.append((starts, hash_ngrams(words.hashes, length)[starts]))
        starts, hashes = map(np.concatenate, zip(*fingerprints))

        bit_idx = (hashes & np.uint64(64 * len(bitmap.value) - 1)).astype(np.int64)
        candidates = np.flatnonzero(bitmap.value[bit_idx >> 6] >> (bit_idx & 63) & 1)
        candidates = candidates[np.argsort(starts[candidates], kind="stable")]
        seeds = self._seeds(
            words, starts[candidates], hashes[candidates], _BEYOND_DOCUMENT
        )
        return {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "seeds": to_list_array(
                seeds, np.searchsorted(starts[candidates], words.bounds)
            ),
            **{name: rows[name] for name in rows.schema.names[2:]},
        }

    def _winnow(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and values of the selected hashes. All ties for a window's minimum are kept."""
        hashes = hash_ngrams(words.hashes, self.gram)
        ngrams_per_window = self.window - self.gram + 1
        minima, (is_full_window, is_selected) = sliding_minimum(
            hashes, ngrams_per_window
        ), np.zeros((2, len(hashes)), bool)
        is_full_window[words.window_starts(self.window)] = True
        for offset in range(min(ngrams_per_window, len(hashes))):
            windows = slice(len(hashes) - offset)
            is_selected[offset:] |= is_full_window[windows] & (
                minima[windows] == hashes[offset:]
            )
        starts = np.flatnonzero(is_selected)
        return starts, hashes[starts]

    def _seeds(
        self,
        words: TokenizedTexts,
        starts: np.ndarray,
        hashes: np.ndarray,
        pad_value: np.uint64,
    ) -> pa.Array:
        """Build a struct per fingerprint with its position and the word hashes of all windows that contain it.

        `before` holds the preceding words, nearest first; `onward` starts at the fingerprint's first word.
        """
        row_idx = np.searchsorted(words.bounds, starts, "right") - 1
        row_starts = words.bounds[row_idx]
        row_ends = words.bounds[row_idx + 1]

        def gather_context(offsets: np.ndarray) -> pa.Array:
            word_idx = starts[:, None] + offsets
            in_bounds = (row_starts[:, None] <= word_idx) & (
                word_idx < row_ends[:, None]
            )
            return matrix_to_list_array(
                np.where(in_bounds, words.hashes[word_idx * in_bounds], pad_value).view(
                    np.int64
                )
            )

        left_context = gather_context(-1 - np.arange(self.window - self.gram))
        right_context = gather_context(np.arange(self.window))
        columns = [
            hashes.view(np.int64),
            starts - row_starts,
            left_context,
            right_context,
        ]
        return pa.StructArray.from_arrays(
            columns, ["fingerprint", "position", "before", "onward"]
        )
