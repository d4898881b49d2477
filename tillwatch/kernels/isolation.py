"""Isolation forest kernels for building a tree from a sample and computing path lengths.

Each tree is a complete binary tree in heap layout: node 1 is the root and node n has children 2n and 2n + 1.
Rows that reach a leaf early keep going left, so every traversal takes the same number of steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def expected_path_length(size: int) -> float:
    """Return the expected depth at which a random tree isolates one of `size` points."""
    if size <= 2:
        return float(max(size - 1, 0))
    return 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def build_tree(
    points: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build a tree by splitting on random features and thresholds until points are isolated or at `max_depth`."""
    width = 1 << max_depth
    feature = np.zeros(width, np.int64)
    threshold = np.full(width, np.inf)
    path_length = np.zeros(width)
    stack = [(1, 0, points)]
    while stack:
        node, depth, samples = stack.pop()
        low = samples.min(axis=0)
        high = samples.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not splittable_features.size:
            path_length[(node << (max_depth - depth)) - width] = (
                depth + expected_path_length(len(samples))
            )
            continue
        split_col = feature[node] = splittable_features[
            rng.integers(splittable_features.size)
        ]
        threshold[node] = min(
            rng.uniform(low[split_col], high[split_col]),
            np.nextafter(high[split_col], -np.inf),
        )
        goes_right = samples[:, split_col] > threshold[node]
        stack += [
            (2 * node, depth + 1, samples[~goes_right]),
            (2 * node + 1, depth + 1, samples[goes_right]),
        ]
    return {"feature": feature, "threshold": threshold, "path_length": path_length}


def mean_path_length(forest: pd.DataFrame, points: np.ndarray) -> np.ndarray:
    flat_points = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    total = np.zeros(len(points))
    for tree in forest.itertuples():
        width = len(tree.path_length)
        node = np.ones(len(points), np.int64)
        for _ in range(width.bit_length() - 1):
            node += node + (
                flat_points.take(row_offsets + tree.feature.take(node))
                > tree.threshold.take(node)
            )
        total += tree.path_length.take(node - width)
    return total / len(forest)
