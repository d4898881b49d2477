"""Hashed word and stem features, counterfactual example generation, and a linear classifier over the features."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa

from tillwatch.llm.kernels.arrays import to_list_array, mark_run_starts
from tillwatch.llm.kernels.learning import sigmoid
from tillwatch.llm.kernels.words import ALPHANUMERIC_TABLE, TokenizedTexts, mix64

# Word prefixes approximate stems, so the model generalizes across inflections and compounds.
_STEM_BYTES = (4, 5, 6, 7, 8)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each feature occurrence."""
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    row_idx, hashes = [words.rows], [words.hashes]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(words.lengths > length)
        row_idx.append(words.rows[long_words])
        hashes.append(
            mix64(words.leading_bytes(words.starts[long_words], length), length)
        )
    return np.concatenate(row_idx), np.concatenate(hashes).view(np.int64)


def count_cues(rows: pa.RecordBatch) -> dict:
    """Compute each feature's document frequency in the batch, both overall and among toxic texts."""
    row_idx, hashes = _extract_hashed_features(rows["text"])
    codes, unique_hashes = pd.factorize(hashes)
    pairs = np.sort(codes * len(rows) + row_idx)
    codes, row_idx = np.divmod(pairs[mark_run_starts(pairs)], len(rows))
    toxic_counts = np.bincount(
        codes[rows["label"].to_numpy()[row_idx] > 0], minlength=len(unique_hashes)
    )
    return {"cue": unique_hashes, "texts": np.bincount(codes), "toxic": toxic_counts}


@dataclass(frozen=True)
class HashedFeatureClassifier:
    """Logistic regression on hashed text features. A feature that occurs n times has the value log2(1 + n)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def strengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse text-by-feature matrix in COO format (rows, columns, values), sorted by row."""
        row_idx, hashes = _extract_hashed_features(texts)
        col_idx = pd.Index(self.cues).get_indexer(hashes)
        cells, counts = np.unique(
            row_idx[col_idx >= 0] << 32 | col_idx[col_idx >= 0], return_counts=True
        )
        return cells >> 32, cells.astype(np.int32), np.log2(1 + counts)

    def score(self, rows: pa.RecordBatch) -> dict:
        row_idx, col_idx, values = self.strengths(rows["text"])
        logits = self.bias + np.bincount(
            row_idx, self.weights[col_idx] * values, len(rows)
        )
        return {"doc_id": rows["doc_id"], "score": sigmoid(logits)}

    def examples(
        self, identity_terms: Sequence[Sequence[str]], rows: pa.RecordBatch
    ) -> dict:
        """Extract features for each labelled text (`pair` 0) and each of its sentences containing an identity term.

        Each such sentence yields two rows with the same `pair` number: the original (`side` 1) and a
        counterfactual with the identity terms swapped (`side` -1).
        """
        records = []
        swaps = {
            term: [other for other in category if other != term]
            for category in identity_terms
            for term in category
            if category[1:]
        }
        term_pattern = re.compile(
            rf"\b(?:{'|'.join(map(re.escape, swaps)) or '(?!)'})\b"
        )
        for doc_id, text, label in zip(
            *(rows[name].to_pylist() for name in ("doc_id", "text", "label"))
        ):
            records.append((doc_id, label, 0, 1, text))
            for pair, sentence in enumerate(
                filter(
                    term_pattern.search, _SENTENCE_PATTERN.findall((text or "").lower())
                ),
                1,
            ):
                counterfactual = term_pattern.sub(
                    partial(_swap_term, swaps, zlib.crc32(sentence.encode())), sentence
                )
                records += [
                    (doc_id, label, pair, 1, sentence),
                    (doc_id, label, pair, -1, counterfactual),
                ]

        *keys, texts = zip(*records)
        row_idx, col_idx, values = self.strengths(pa.array(texts, pa.string()))
        offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
        keys = dict(zip(("doc_id", "label", "pair", "side"), map(np.array, keys)))
        return {
            **keys,
            "columns": to_list_array(col_idx, offsets),
            "values": to_list_array(values, offsets),
        }


def _swap_term(swaps: dict[str, list[str]], choice: int, match: re.Match) -> str:
    replacements = swaps[match[0]]
    return replacements[choice % len(replacements)]
