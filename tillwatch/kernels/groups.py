"""Helpers for applying a vectorised NumPy kernel to batches of sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A kernel takes a table of complete groups and the start index of each row's group.
Kernel = Callable[[pa.Table, np.ndarray], dict[str, np.ndarray | pa.Array]]


def apply_to_groups(
    keys: Sequence[str],
    kernel: Kernel,
    fields: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.StructArray]:
    """Apply `kernel` to batches sorted by `keys` and yield the requested output fields, converting NaN to null."""
    for table in _rebatch_by_group(keys, batches):
        results = kernel(table, _get_group_starts(table, keys))
        yield pa.StructArray.from_arrays(
            [pa.array(results[name], from_pandas=True) for name in fields], fields
        )


def column_to_numpy(table: pa.Table, name: str | None, default: float) -> np.ndarray:
    """Convert a numeric column to NumPy, using `default` for nulls, or for every row if the column is absent."""
    return (
        table[name].fill_null(default).to_numpy()
        if name in table.column_names
        else np.full(len(table), default)
    )


def _get_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    is_start = np.zeros(len(table), bool)
    for key in keys:
        prev, curr = table[key][:-1], table[key][1:]
        is_start[1:] |= pc.coalesce(
            pc.not_equal(prev, curr), pc.xor(prev.is_null(), curr.is_null())
        ).to_numpy()
    return np.maximum.accumulate(np.where(is_start, np.arange(is_start.size), 0))


def _rebatch_by_group(
    keys: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Align Arrow batches to group boundaries, buffering the last group in case it continues in the next batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        prev_row = buffer[-1][-1:] if buffer else batch[:1]
        last_start = (
            _get_group_starts(pa.Table.from_batches([prev_row, batch]), keys)[-1] - 1
        )
        if last_start >= 0:
            yield pa.Table.from_batches([*buffer, batch[:last_start]])
            buffer, batch = [], batch[last_start:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
