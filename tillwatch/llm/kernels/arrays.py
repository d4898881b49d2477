"""Ragged array utilities. Arrays are stored as flat values plus offsets: each row's start, then the last row's end."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Fixed overhead added to each row's text size, so that chunks of empty texts are also bounded.
_BYTES_PER_ROW = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_to_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first entry and wherever any column differs from the previous entry."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values as raw bytes, so Spark can transfer them without per-element processing."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def from_binary_array(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column created by `to_binary_array` into values and offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data[offsets[0] : offsets[-1]].to_pybytes(), dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def map_chunks(
    kernel: Callable[[pa.RecordBatch], dict],
    chunk_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply a kernel to chunks of whole rows, each holding roughly `chunk_bytes` bytes of `text`."""
    for batch in batches:
        sizes = np.diff(from_binary_array(batch["text"], "u1")[1]) + _BYTES_PER_ROW
        starts = np.flatnonzero(mark_run_starts(np.cumsum(sizes) // chunk_bytes))
        for start, end in pairwise([*starts, len(batch)]):
            yield pa.record_batch(kernel(batch[start:end]))
