"""Text shingling and MinHash labels for the trees of an LSH forest."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwatch.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
    matrix_to_list_array,
    offsets_to_row_indices,
)
from tillwatch.llm.kernels.words import (
    LOWER_CASE_TABLE,
    TokenizedTexts,
    hash_ngrams,
    mix64,
)

# Number of MinHash values in a label after its region prefix. Each is truncated to one byte.
BRANCH_DEPTH = 4


@dataclass(frozen=True)
class LSHForest:
    """Computes `trees` independent MinHash labels for each set of `shingle`-word shingles.

    Sets whose labels match on the first `region_depth` MinHash values share a region (LSH bucket) of that tree.
    Two sets with Jaccard similarity s share no region with probability (1 - s ** region_depth) ** trees, which
    is 5e-6 at s = 0.75 with the defaults.
    """

    shingle: int = 5
    trees: int = 32
    region_depth: int = 4
    leaf_size: int = 8

    def labels(self, rows: pa.RecordBatch) -> dict:
        """Return each text's shingle set size, a 128-bit digest of the set, and its region and branch in every tree."""
        shingles, offsets = self._sets(rows["text"])
        sizes = np.diff(offsets)
        non_empty = sizes > 0
        starts = offsets[:-1][sizes > 0]

        digests = np.zeros((len(rows), 2), np.uint64)
        digests[non_empty] = np.column_stack(
            [np.add.reduceat(mix64(shingles, seed), starts) for seed in (1, 2)]
        )

        depth = self.region_depth + BRANCH_DEPTH
        multipliers = (
            mix64(np.arange(self.trees * depth, dtype=np.uint64)).astype(np.uint32) | 1
        )
        shingles32 = shingles.astype(np.uint32)
        signatures = np.zeros((len(rows), len(multipliers)), np.uint32)
        signatures[non_empty] = np.column_stack(
            [
                np.minimum.reduceat(shingles32 * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        signatures = signatures.reshape(len(rows), self.trees, depth)

        regions = mix64(np.arange(self.trees, dtype=np.uint64))
        for level in range(self.region_depth):
            regions = mix64(regions + signatures[:, :, level])
        branches = (
            signatures[:, :, self.region_depth :]
            .astype(np.uint8)
            .view(">i4")[:, :, 0]
            .astype(np.int32)
        )
        return {
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "digest": to_binary_array(digests.ravel(), 2 * np.arange(len(rows) + 1)),
            "region": matrix_to_list_array(regions.view(np.int64)),
            "branch": matrix_to_list_array(branches),
        }

    def shingle_sets(self, rows: pa.RecordBatch) -> dict:
        shingles, offsets = self._sets(rows["text"])
        return {
            "node": rows["doc_id"],
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, with offsets. A text shorter than a shingle counts as one."""
        words = TokenizedTexts(texts, LOWER_CASE_TABLE)
        hashes = hash_ngrams(words.hashes, self.shingle)
        is_shingle_start = np.zeros(len(words.starts), bool)
        is_shingle_start[words.window_starts(self.shingle)] = True
        for length in range(1, self.shingle):
            starts = words.bounds[:-1][words.counts == length]
            word_hashes = words.hashes[starts[:, None] + np.arange(length)].ravel()
            hashes[starts], is_shingle_start[starts] = (
                hash_ngrams(word_hashes, length)[::length],
                True,
            )

        shingles = hashes[is_shingle_start]
        offsets = lengths_to_offsets(is_shingle_start)[words.bounds]
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        distinct_mask = mark_run_starts(shingles, offsets_to_row_indices(offsets))
        return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
