"""Expanding-window order statistics over the preceding rows in each group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from tillwatch.kernels.groups import column_to_numpy
from tillwatch.kernels.wavelet import code_at, weight_at_most


class _PrefixRankIndex:
    """Index of weighted values, encoded by dense rank within each group. NaN values get zero weight."""

    def __init__(self, values: np.ndarray, weights: np.ndarray, starts: np.ndarray):
        self.weights = np.where(np.isnan(values), 0, weights)
        values = np.nan_to_num(values)
        order = np.lexsort((values, starts))
        sorted_values = values[order]
        self.ranges = np.stack((starts, np.arange(starts.size)))
        is_new_value = (starts == self.ranges[1]) | (
            sorted_values != np.roll(sorted_values, 1)
        )
        sorted_ids = np.cumsum(is_new_value) - 1
        self.distinct = sorted_values[is_new_value]
        self.first_ids = sorted_ids[starts]
        self.ids = np.empty_like(sorted_ids)
        self.ids[order] = sorted_ids
        self.codes = self.ids - self.first_ids

    def quantile(self, q: float, wanted: np.ndarray) -> np.ndarray:
        """Return the interpolated quantile of the values preceding each row in the `wanted` mask.

        Rows outside the mask or with no preceding values get NaN.
        """
        prefix_weights = np.cumsum(self.weights) - self.weights
        sizes = prefix_weights - prefix_weights[self.ranges[0]]
        rows = np.flatnonzero(wanted & (sizes > 0))
        fractions, ranks = np.modf(q * (sizes[rows] - 1))
        interp_mask = fractions > 0
        query_rows = np.concatenate((rows, rows[interp_mask]))
        ranks = np.concatenate((ranks, ranks[interp_mask] + 1))
        codes = code_at(
            self.codes,
            self.weights,
            self.ranges.take(query_rows, axis=1),
            ranks.astype(np.int64),
        )
        lower, upper = np.split(
            self.distinct[self.first_ids[query_rows] + codes], [rows.size]
        )
        result = np.full(sizes.size, np.nan)
        result[rows] = lower
        result[rows[interp_mask]] += (upper - lower[interp_mask]) * fractions[
            interp_mask
        ]
        return result


def order_statistics(
    table: pa.Table,
    starts: np.ndarray,
    column: str,
    quantiles: Mapping[str, float],
    spreads: Sequence[str],
    ranks: Sequence[str],
) -> dict[str, np.ndarray]:
    """Compute the quantiles, spread and rank of `column` over preceding rows, keyed by output name.

    Each history slice begins with summary rows for the earlier slices. A summary row holds either the number of
    earlier rows (`_stands_for`) represented by one `_value` or `_distance`, or the number of earlier rows at or
    below a value (`_not_above`). Results are undefined for rows where `_wanted` is false.
    """
    summary_counts = column_to_numpy(table, "_stands_for", -1)
    is_data_row = summary_counts < 0
    weights = np.abs(summary_counts)
    values = np.where(
        is_data_row,
        column_to_numpy(table, column, np.nan),
        column_to_numpy(table, "_value", np.nan),
    )
    index = _PrefixRankIndex(values, weights, starts)

    wanted = is_data_row & column_to_numpy(table, "_wanted", True)
    # The spread needs the running median at every data row, not just the requested ones.
    query_masks = dict.fromkeys(quantiles.values(), wanted) | (
        {0.5: is_data_row} if spreads else {}
    )
    quantile_values = {q: index.quantile(q, mask) for q, mask in query_masks.items()}
    results = {name: quantile_values[q] for name, q in quantiles.items()}
    if spreads:
        abs_dev = np.where(
            is_data_row,
            np.abs(values - quantile_values[0.5]),
            column_to_numpy(table, "_distance", np.nan),
        )
        results |= dict.fromkeys(
            spreads, _PrefixRankIndex(abs_dev, weights, starts).quantile(0.5, wanted)
        )
    if ranks:
        prior_counts = np.zeros(index.distinct.size, np.int64)
        np.maximum.at(prior_counts, index.ids, column_to_numpy(table, "_not_above", 0))
        local_counts = np.zeros(is_data_row.size, np.int64)
        local_counts[wanted] = weight_at_most(
            index.codes, is_data_row, index.ranges[:, wanted], index.codes[wanted]
        )
        results |= dict.fromkeys(ranks, local_counts + prior_counts[index.ids])
    return results


def weight_not_above(
    table: pa.Table, starts: np.ndarray, column: str, weight: str, name: str
) -> dict[str, np.ndarray]:
    """Sum the weights of preceding rows whose value is less than or equal to the current row's."""
    index = _PrefixRankIndex(table[column].to_numpy(), table[weight].to_numpy(), starts)
    return {name: weight_at_most(index.codes, index.weights, index.ranges, index.codes)}


def quantiles_of_sketches(
    table: pa.Table, starts: np.ndarray, quantiles: Mapping[str, float]
) -> dict[str, np.ndarray]:
    """Compute quantiles over preceding rows in each group, where each row is a sketch (`_points`) of `_rows` values."""
    points = table["_points"].combine_chunks().flatten().to_numpy()
    width = points.size // len(table)
    index = _PrefixRankIndex(
        points,
        np.repeat(table["_rows"].to_numpy(), width),
        np.repeat(starts * width, width),
    )
    is_sketch_start = np.arange(points.size) % width == 0
    return {
        name: index.quantile(q, is_sketch_start)[is_sketch_start]
        for name, q in quantiles.items()
    }
