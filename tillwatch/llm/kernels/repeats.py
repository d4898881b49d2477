"""Per-block kernels for the three passes of substring deduplication."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.kernels.arrays import to_list_array, mark_run_starts
from tillwatch.llm.kernels.words import (
    CASE_PRESERVING_TABLE,
    TokenizedTexts,
    hash_ngrams,
    mix64,
    sliding_minimum,
)

DIGEST_DTYPE = "S16"
_MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class WindowSketch:
    """Parameters for a count-min sketch of word windows, with `depth` rows of 2 ** `width_bits` counters.

    Each window is keyed by its minimizer, the minimum hash of its half-window n-grams. Identical windows still map
    to the same counters, and adjacent windows often do too, so one update can cover a run of windows.
    """

    window: int
    depth: int
    width_bits: int

    def updates(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's local sketch as counter keys, each with an increment of 1."""
        counters = self._counters(TokenizedTexts(rows["text"], CASE_PRESERVING_TABLE))[
            2
        ].ravel()
        return counters, np.ones(len(counters), np.int64)

    def suspects(
        self, rows: pa.RecordBatch, merged_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the digest and document id of each window that the merged sketch flags as a duplicate candidate."""
        words = TokenizedTexts(rows["text"], CASE_PRESERVING_TABLE)
        starts, digests = self._estimated_repeats(words, merged_counts)
        return digests, _ids(rows)[words.rows[starts]]

    def cut(
        self, rows: pa.RecordBatch, merged_counts: np.ndarray, min_doc_ids: np.ndarray
    ) -> dict:
        """Remove the word windows that also occur in a document with a smaller id."""
        words = TokenizedTexts(rows["text"], CASE_PRESERVING_TABLE)
        starts, digests = self._estimated_repeats(words, merged_counts)
        starts = starts[
            min_doc_ids[np.unique(digests, return_inverse=True)[1]]
            < _ids(rows)[words.rows[starts]]
        ]

        is_span_start = mark_run_starts(words.rows[starts]) | (
            np.diff(starts, prepend=0) > self.window
        )
        span_starts = starts[is_span_start]
        span_ends = starts[np.roll(is_span_start, -1)] + self.window
        span_rows = words.rows[span_starts]
        doc_offsets = words.bounds[span_rows]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_offsets, span_ends - doc_offsets], ["start", "end"]
        )
        return {
            "doc_id": rows["doc_id"],
            "text": _remove_spans(rows["text"], words, span_starts, span_ends),
            "n_words": words.counts,
            "n_removed": np.bincount(
                span_rows, span_ends - span_starts, len(rows)
            ).astype(np.int64),
            "removed": to_list_array(spans, np.searchsorted(span_starts, words.bounds)),
            **{name: rows[name] for name in rows.schema.names[2:]},
        }

    def _counters(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start word and minimizer run index, and each run's counter key per sketch row."""
        starts = words.window_starts(self.window)
        half_window = (self.window + 1) // 2
        minimizers = sliding_minimum(
            hash_ngrams(words.hashes, half_window), self.window - half_window + 1
        )[starts]
        is_run_start = mark_run_starts(minimizers, words.rows[starts])
        column_mask = np.uint64(2**64 - 2 ** (64 - self.width_bits))
        counters = [
            mix64(minimizers[is_run_start], row) & column_mask | np.uint64(row)
            for row in range(self.depth)
        ]
        return starts, np.cumsum(is_run_start) - 1, np.stack(counters)

    def _estimated_repeats(
        self, words: TokenizedTexts, merged_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, run_idx, counters = self._counters(words)
        estimates = (
            merged_counts[np.unique(counters, return_inverse=True)[1]]
            .reshape(counters.shape)
            .min(axis=0)
        )
        starts = starts[estimates[run_idx] > 1]
        digest_halves = [
            hash_ngrams(words.hashes, self.window, seed)[starts] for seed in (1, 2)
        ]
        return starts, np.column_stack(digest_halves).ravel().view(DIGEST_DTYPE)


def _ids(rows: pa.RecordBatch) -> np.ndarray:
    return rows["doc_id"].fill_null(_MAX_ID).to_numpy()


def _remove_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> pa.Array:
    """Remove the given word spans from the texts, including each span's trailing whitespace."""
    buffers = [
        None if text is None else bytearray(text)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    byte_ends = np.append(words.starts, len(words.data))[span_ends]
    for row, start, end in zip(
        words.rows[span_starts][::-1], words.starts[span_starts][::-1], byte_ends[::-1]
    ):
        del buffers[row][start - words.text_starts[row] : end - words.text_starts[row]]
    return pa.array(buffers, pa.large_binary()).cast(texts.type)
