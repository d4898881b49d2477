"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Segments of equal length are interchangeable, so the packing plan only needs the length histogram, which has at
most `capacity` entries regardless of corpus size. Spark then assigns the segments to the planned slots.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.llm.corpus import map_texts, materialize, select_texts
from tillwatch.llm.kernels.tokens import TextEncoder, WordEncoder, cut_into_pieces

_SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = ["length", "first_rank", "repeats", "first_sequence", "offset"]
_BYTES_PER_ID = 4
_CHUNK_BYTES = 4 << 20
_MIN_SEGMENTS_PER_BUCKET = 128


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and pack them into sequences of at most `capacity` tokens.

    Returns one row per segment: its `start` and `length` within the document's `doc_tokens`, its token `ids` as
    little-endian uint32 values, its zero-based `sequence_id`, and its `offset` in that sequence. Only documents
    longer than `capacity` are split. `tokenizer_path` points to a `tokenizers` file, needed only on the driver.
    `by_word` is several times faster, and gives the same IDs if the tokenizer splits on whitespace and discards it.

    A null or empty text produces only `eos_id`. Duplicate rows and rows with a null ID are all packed.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = (WordEncoder if by_word else TextEncoder)(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(
        _PickleByValue(encoder)
    )
    split_texts = partial(cut_into_pieces, broadcast_encoder, eos_id, capacity)
    return _assign_to_sequences(
        materialize(
            map_texts(
                select_texts(documents), split_texts, _SEGMENT_SCHEMA, _CHUNK_BYTES
            )
        ),
        capacity,
    )


def assemble_sequences(
    segments: DataFrame, capacity: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, unpadded token count, and each segment's document ID and length.

    A sequence is padded to `capacity` unless its length is a power of two, which can be batched at its own length.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        *alias_columns(parts=parts, n_tokens=F.sum("length"))
    )
    n_tokens = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity) * _BYTES_PER_ID
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    ids = F.rpad(
        ids,
        padded_bytes.cast("int"),
        F.lit(padding_id.to_bytes(_BYTES_PER_ID, "little")),
    )
    output_columns = alias_columns(
        ids=ids, doc_ids=F.col("parts.doc_id"), lengths=F.col("parts.length")
    )
    return sequences.select("sequence_id", "n_tokens", *output_columns)


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (multisets of lengths) that cover the histogram, each with its number of sequences.

    Each pattern starts with the longest remaining segment and adds the segments that best fill the sequence. It is
    repeated while enough segments remain. This at least halves the count of one length, so the plan stays small.
    """
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while remaining:
        max_length = next(iter(remaining))
        pattern = _find_best_fill(
            {**remaining, max_length: remaining[max_length] - 1}, capacity - max_length
        )
        pattern[max_length] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _find_best_fill(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Solve subset sum to find the segment lengths that best fill `capacity`, preferring long segments on ties.

    Bit s of `reachable_sums` is set if some subset of the segments has total length s.
    """
    reachable_sums = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        if reachable_sums >> capacity:
            break
        # Binary splitting: groups of 1, 2, 4, ... segments can be combined to form any count.
        available = min(count, capacity // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            steps.append((length, group_size, reachable_sums))
            reachable_sums |= (reachable_sums << length * group_size) & mask
            available = available - group_size
            group_size = 2 * group_size

    remaining_sum = reachable_sums.bit_length() - 1
    selected = Counter()
    for length, group_size, previous_sums in reversed(steps):
        if not previous_sums >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= length * group_size
    return selected


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern slot, with the range of ranks assigned to it among segments of that length."""
    next_rank, first_sequence = Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length in sorted(pattern.elements(), reverse=True):
            yield length, next_rank[length], repeats, first_sequence, offset
            next_rank[length] += repeats
            offset += length
        first_sequence += repeats


def _assign_to_sequences(segments: DataFrame, capacity: int) -> DataFrame:
    histogram = dict(segments.groupBy("length").count().collect())
    slot_rows = np.array(list(_generate_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = segments.sparkSession.createDataFrame(
        pa.table(list(slot_rows.T), _SLOT_COLUMNS)
    )
    repeat_index = F.col("rank") - F.col("first_rank")
    assigned = (
        _rank_within_length(segments, histogram)
        .join(F.broadcast(slots), "length")
        .filter(repeat_index.between(0, F.col("repeats") - 1))
    )
    return assigned.select(
        *segments.columns,
        (F.col("first_sequence") + repeat_index).alias("sequence_id"),
        "offset",
    )


def _rank_within_length(segments: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank segments of each length from 0. To avoid skew, common lengths are salted into separately ranked buckets."""
    bucket_size = max(
        _MIN_SEGMENTS_PER_BUCKET, math.isqrt(sum(histogram.values())) // 8
    )
    n_buckets = [
        histogram.get(length, 0) // bucket_size + 1
        for length in range(max(histogram, default=0) + 1)
    ]
    n_buckets = F.from_json(F.lit(str(n_buckets)), "array<long>")[F.col("length")]
    salted = segments.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "start"), n_buckets)
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("origin"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "start")
    )
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("origin") + rank_in_bucket - 1
    )


class _PickleByValue:
    """Wrapper that unpickles as its value. A plain broadcast would need the value's class on every executor."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)
