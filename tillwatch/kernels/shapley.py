"""Exact path-dependent TreeSHAP values for tree ensembles (Lundberg, Erion and Lee, 2018), using lookup tables.

A leaf's contribution to each feature depends only on which path features a row satisfies the splits for. A path
has at most `depth` features, so all contributions are precomputed and each row costs one lookup per leaf.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.polynomial.legendre import leggauss


class PathStep(NamedTuple):
    """A split on a root-to-leaf path, with the fraction of the node's training weight that took this branch."""

    feature: int
    left_when: float | tuple[float, ...]
    goes_left: bool
    share: float


class Leaf(NamedTuple):
    turns: Sequence[PathStep]
    features: Sequence[int]
    expected: float
    table: np.ndarray


def tabulate_leaf(path: Sequence[PathStep], value: float) -> Leaf:
    """Precompute a leaf's Shapley values by integrating along the multilinear extension's diagonal (Owen, 1972)."""
    features = sorted({step.feature for step in path})
    cover = np.array(
        [
            np.prod([step.share for step in path if step.feature == feature])
            for feature in features
        ]
    )
    satisfied = (np.arange(1 << len(features))[:, None] >> np.arange(len(features))) & 1
    table = np.zeros(satisfied.shape)
    for node, weight in zip(*leggauss(len(features) // 2 + 1)):
        interpolated = cover + (node + 1) / 2 * (satisfied - cover)
        table += (
            weight
            / 2
            * (satisfied - cover)
            * interpolated.prod(axis=1, keepdims=True)
            / interpolated
        )
    return Leaf(path, features, value * cover.prod(), value * table.T.copy())


def compute_shapley_values(leaves: Sequence[Leaf], points: np.ndarray) -> np.ndarray:
    """Return Shapley values as an array of shape (n_points, n_features)."""
    columns = points.T.copy()
    left_masks = {
        (feature, rule): (
            np.isin(columns[feature], rule)
            if isinstance(rule, tuple)
            else columns[feature] <= rule
        )
        for feature, rule in {step[:2] for leaf in leaves for step in leaf.turns}
    }
    values = np.zeros(columns.shape)
    for leaf in leaves:
        unsatisfied_bits = np.zeros(len(points), np.int64)
        for step in leaf.turns:
            unsatisfied_bits |= (
                left_masks[step[:2]] != step.goes_left
            ) << leaf.features.index(step.feature)
        satisfied_bits = leaf.table.shape[1] - 1 - unsatisfied_bits
        for feature, contributions in zip(leaf.features, leaf.table):
            values[feature] += contributions[satisfied_bits]
    return values.T
