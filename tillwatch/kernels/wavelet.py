"""Vectorised range counting and range selection queries using a wavelet matrix."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def weight_at_most(
    codes: np.ndarray, weights: np.ndarray, ranges: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """For each range, sum the weights of the rows whose code is less than or equal to the limit."""
    exclusive_limits = limits + 1
    return _traverse_wavelet_matrix(
        codes, weights, ranges, lambda bit, _: (exclusive_limits >> bit) & 1 == 1
    )[1]


def code_at(
    codes: np.ndarray, weights: np.ndarray, ranges: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """For each range, return the code at the zero-based sorted position in `places`; undefined if out of bounds."""
    return _traverse_wavelet_matrix(
        codes, weights, ranges, lambda _, weight_below: places >= weight_below
    )[0]


def _traverse_wavelet_matrix(
    codes: np.ndarray,
    weights: np.ndarray,
    ranges: np.ndarray,
    choose_bit: Callable[[int, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse a wavelet matrix (Claude and Navarro, 2012), returning each selected code and the weight below it.

    Codes are non-negative integers, and `ranges` has two rows: start indices and exclusive end indices. Each bit
    of the codes costs a few vector operations, and only one level of the matrix is in memory at a time.
    """
    selected_codes, weight_below = np.zeros((2, ranges.shape[1]), np.int64)
    zero_counts, zero_weights = np.zeros((2, codes.size + 1), np.int64)
    for bit in reversed(range(int(codes.max() + 1).bit_length())):
        is_zero = codes & (1 << bit) == 0
        np.cumsum(is_zero, out=zero_counts[1:])
        np.cumsum(weights * is_zero, out=zero_weights[1:])
        weight_below_ones = (
            weight_below + zero_weights.take(ranges[1]) - zero_weights.take(ranges[0])
        )
        take_ones = choose_bit(bit, weight_below_ones)
        weight_below = np.where(take_ones, weight_below_ones, weight_below)
        selected_codes = 2 * selected_codes + take_ones
        zeros_before = zero_counts.take(ranges)
        ranges = np.where(
            take_ones, zero_counts[-1] + ranges - zeros_before, zeros_before
        )
        partition_order = np.concatenate(
            (np.flatnonzero(is_zero), np.flatnonzero(~is_zero))
        )
        codes = codes.take(partition_order)
        weights = weights.take(partition_order)
    return selected_codes, weight_below
