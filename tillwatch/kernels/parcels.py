"""Serialization of rows to and from compressed Parquet payloads, grouped by destination task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_MAX_CHUNK_BYTES = 64 * 2**20


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk of rows into one Parquet payload (`_parcel`) per `_task`.

    The columnar encoding takes a fraction of the space of the row format.
    """
    for table in _coalesce_batches(batches):
        task_ids = table["_task"].to_numpy()
        order = np.argsort(task_ids, kind="stable")
        distinct_task_ids, starts = np.unique(task_ids[order], return_index=True)
        for task_id, indices in zip(distinct_task_ids, np.split(order, starts[1:])):
            sink = pa.BufferOutputStream()
            pq.write_table(
                table.take(indices),
                sink,
                compression="zstd",
                write_statistics=False,
                store_schema=False,
            )
            yield pa.record_batch(
                {
                    "_task": pa.array([task_id], pa.int32()),
                    "_parcel": [sink.getvalue().to_pybytes()],
                }
            )


def deserialize_tables(payloads: pa.Table) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
        for payload in payloads["_parcel"]
    )
    return pa.concat_tables(file.read(use_threads=False) for file in files)


def join_one_to_one(
    left: pa.Table, right: pa.Table, keys: Sequence[str], columns: Sequence[str]
) -> pa.Table:
    """Append `columns` from `right` to `left`, joining on `keys`. Rows with duplicate keys are matched one to one."""
    left_keys, right_keys = (
        np.stack([table[key].to_numpy() for key in keys]) for table in (left, right)
    )
    left_order = np.lexsort(left_keys)
    right_order = np.lexsort(right_keys)
    if not np.array_equal(left_keys[:, left_order], right_keys[:, right_order]):
        raise ValueError("the derived rows don't match the given rows one to one")
    right_indices = np.empty_like(left_order)
    right_indices[left_order] = right_order
    for name in columns:
        left = left.append_column(name, right[name].take(right_indices))
    return left


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MAX_CHUNK_BYTES:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield table
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
