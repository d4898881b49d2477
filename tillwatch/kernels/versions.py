"""Point-in-time history features, where each row only uses rows within its visible version range."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from tillwatch.kernels.groups import column_to_numpy
from tillwatch.kernels.wavelet import weight_at_most

_SENTINEL_BOUND = 2**62


def measure_visible(
    table: pa.Table,
    starts: np.ndarray,
    visibility: Sequence[str | None],
    clock: str,
    weight: str | None,
    counts: Mapping[str, int],
    previous: Mapping[str, tuple[str, int]],
    means: Mapping[str, tuple[str, int]],
) -> dict[str, np.ndarray | pa.Array]:
    """Compute counts, lagged values and rolling means over each row's visible history.

    `counts` maps output names to a time lag and counts the rows at least that much older. `previous` and `means`
    map output names to a column and a lookback depth in rows. `visibility` names the columns holding a row's
    version and its oldest and newest visible versions.
    """
    versions, oldest, newest = (
        column_to_numpy(table, name, default)
        for name, default in zip(visibility, (0, -_SENTINEL_BOUND, _SENTINEL_BOUND))
    )
    distinct = np.unique(versions)
    codes, lower_codes, upper_codes = (
        distinct.searchsorted(v, "right") for v in (versions, oldest - 1, newest)
    )
    results = {}
    for name, lag in counts.items():
        weights = column_to_numpy(table, weight, 0 if weight else 1) * (
            column_to_numpy(table, "_lag", lag) == lag
        )
        ranges = np.stack(
            (starts, _get_window_ends(table[clock].to_numpy(), starts, lag))
        )
        results[name] = weight_at_most(codes, weights, ranges, upper_codes)
        if lower_codes.any():
            results[name] -= weight_at_most(codes, weights, ranges, lower_codes)

    max_depth = max(
        (depth for _, depth in (*previous.values(), *means.values())), default=0
    )
    indices = np.array(
        list(
            islice(
                _iter_visible_predecessors(versions, oldest, newest, starts), max_depth
            )
        )
    )
    for name, (column, depth) in previous.items():
        results[name] = (
            table[column]
            .combine_chunks()
            .take(pa.array(indices[depth - 1], mask=indices[depth - 1] < 0))
        )
    for name, (column, depth) in means.items():
        values = np.where(
            indices >= 0, column_to_numpy(table, column, np.nan)[indices], np.nan
        )[:depth]
        with np.errstate(invalid="ignore"):
            results[name] = np.nansum(values[::-1], axis=0) / np.count_nonzero(
                ~np.isnan(values), axis=0
            )
    return results


def _get_window_ends(times: np.ndarray, starts: np.ndarray, lag: int) -> np.ndarray:
    """For each row, return the exclusive end index of the rows in its group that are at least `lag` older."""
    distinct = np.unique(times)
    keys, cutoffs = (
        starts * (distinct.size + 1) + distinct.searchsorted(t, "right")
        for t in (times, times - lag)
    )
    return keys.searchsorted(cutoffs, "right")


def _iter_visible_predecessors(
    versions: np.ndarray, oldest: np.ndarray, newest: np.ndarray, starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of each row's visible predecessors, most recent first, with -1 where none remain.

    Every visible version range contains 0. A run of rows is therefore hidden if its closest version on each
    side of 0 is out of range, which allows skipping 2^k rows at a time.
    """
    max_distances = np.stack((newest, -oldest))
    distances = np.stack((versions, -versions))
    # Sparse table: range_min[k][side, i] is the minimum distance from 0 among the 2^k rows ending at row i.
    range_min = [np.where(distances < 0, _SENTINEL_BOUND + 1, distances)]
    max_offset = (np.arange(starts.size) - starts).max()
    while (width := 1 << (len(range_min) - 1)) < max_offset:
        prev_min = range_min[-1]
        range_min.append(
            np.hstack(
                (
                    prev_min[:, :width],
                    np.minimum(prev_min[:, width:], prev_min[:, :-width]),
                )
            )
        )

    def is_hidden(level: int, rows: np.ndarray) -> np.ndarray:
        return (
            range_min[level].take(cursor[rows], axis=1, mode="clip")
            > max_distances.take(rows, axis=1)
        ).all(axis=0)

    cursor = np.arange(versions.size)
    while True:
        cursor -= 1
        active_rows = np.flatnonzero(cursor >= starts)
        unresolved_rows = active_rows[is_hidden(0, active_rows)]
        for level in reversed(range(len(range_min))):
            cursor[unresolved_rows] -= is_hidden(level, unresolved_rows) << level
        yield np.where(cursor >= starts, cursor, -1)
