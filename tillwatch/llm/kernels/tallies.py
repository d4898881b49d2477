"""Executor-side kernels for `tillwatch.llm.blocks`: block serialization and messaging between blocks and shards."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from tillwatch.llm.kernels.arrays import (
    to_binary_array,
    mark_run_starts,
    from_binary_array,
)
from tillwatch.llm.kernels.words import CASE_PRESERVING_TABLE, TokenizedTexts

# A shard merges its buffered entries whenever their count exceeds this threshold.
_MOST_WAITING = 2_000_000


def store_block(rows: pa.RecordBatch) -> dict:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(rows)
    return {
        "words": [len(TokenizedTexts(rows["text"], CASE_PRESERVING_TABLE).starts)],
        "content": [sink.getvalue().to_pybytes()],
    }


def visit_blocks(
    kernel: Callable[..., dict], tallies: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    """Call the kernel with each block's rows (part 0) and its results from each aggregation (parts 1 and up)."""
    for block, runs in _group_sorted_batches(batches, "block", "part"):
        aggregates = [[np.zeros(0, np.int64)] for _ in range(tallies)]
        for part, messages in runs:
            if part:
                aggregates[part - 1].append(
                    from_binary_array(messages["content"], "i8")[0]
                )
            else:
                rows = pa.ipc.open_stream(
                    messages["content"][0].as_py()
                ).read_next_batch()
        result = pa.record_batch(kernel(rows, *map(np.concatenate, aggregates)))
        yield result.append_column("block", pa.repeat(block, len(result)))


def reduce_by_key(
    keys: np.ndarray, values: np.ndarray, combine: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, with each key's values reduced by `combine`."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(mark_run_starts(keys))
    return keys[starts], combine.reduceat(values[order].astype(np.int64), starts)


def address(entries: Callable, combine: np.ufunc, shards: int, *block) -> dict:
    """Pre-aggregate a block's entries and range-partition them by key into one message per shard."""
    keys, values = reduce_by_key(*entries(*block), combine)
    key_prefixes = (
        keys >> np.uint64(32)
        if keys.dtype.kind == "u"
        else keys.view(">u4")[:: keys.itemsize // 4]
    )
    shard_ids = key_prefixes.astype(np.int64) * shards >> 32
    starts = np.flatnonzero(mark_run_starts(shard_ids))
    offsets = np.append(starts, len(keys))
    return {
        "shard": shard_ids[starts],
        "keys": to_binary_array(keys, offsets),
        "values": to_binary_array(values, offsets),
    }


def answer(
    key_type: str, combine: np.ufunc, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process each shard's messages twice: aggregate them in round 0, then reply to each with its totals in round 1.

    A shard's first reply also reports the number of keys with a nonzero total and the sum of all totals.
    """
    for shard, runs in _group_sorted_batches(batches, "shard", "round"):
        pending, n_pending = [], 0
        for is_reply_round, messages in runs:
            message_keys, offsets = from_binary_array(messages["keys"], key_type)
            summary = np.zeros((2, len(messages)), np.int64)
            if pending and (is_reply_round or n_pending > _MOST_WAITING):
                keys, totals = reduce_by_key(
                    *map(np.concatenate, zip(*pending)), combine
                )
                pending = [] if is_reply_round else [(keys, totals)]
                n_pending = 0
                summary[:, 0] = np.count_nonzero(totals), totals.sum()
            if is_reply_round:
                content = to_binary_array(
                    totals[np.searchsorted(keys, message_keys)], offsets
                )
                columns = [
                    messages["block"],
                    pa.repeat(shard, len(messages)),
                    content,
                    *summary,
                ]
                yield pa.record_batch(
                    columns, ["block", "shard", "content", "keys", "total"]
                )
            else:
                pending.append(
                    (message_keys, from_binary_array(messages["values"], "i8")[0])
                )
                n_pending += len(message_keys)


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], outer_col: str, inner_col: str
) -> Iterator[tuple[int, Iterator]]:
    """Group pre-sorted rows by `outer_col`, yielding each group as batch slices with a constant `inner_col`."""

    def iter_slices() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for batch in batches:
            outer_keys = batch[outer_col].to_numpy()
            inner_keys = batch[inner_col].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(mark_run_starts(outer_keys, inner_keys)), len(batch)]
            ):
                yield int(outer_keys[start]), int(inner_keys[start]), batch[start:end]

    for key, group in groupby(iter_slices(), lambda run: run[0]):
        yield key, (run[1:] for run in group)
