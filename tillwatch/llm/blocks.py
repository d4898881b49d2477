"""Corpus-wide n-gram aggregation, with totals joined back to the documents that contain each key.

Shuffling one row per word and then shuffling the totals back would move many times the size of the corpus.
Instead, documents are materialized once in blocks of a few megabytes. Each block pre-aggregates its entries and
sends them as packed arrays to the shards that own the keys. Each shard merges the partial aggregates and returns
only the totals, in request order. Even a hot key costs just one entry per block. The number of shards scales with
the corpus, and nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import map_texts, materialize
from tillwatch.llm.kernels import tallies

BLOCK_BYTES_KEY = "spark.tillwatch.textBlockBytes"
DEFAULT_BLOCK_BYTES = 3 << 20

_BLOCKS_PER_TASK = 4
_ENTRIES_PER_TASK = 2_000_000
# Use several shards per task to reduce skew from hash partitioning.
_SHARDS_PER_TASK = 3


@dataclass(frozen=True)
class ShardResults:
    """Materialized aggregation results from all shards."""

    replies: DataFrame

    def summary(self) -> tuple[int, int]:
        """Return the number of keys with a non-zero total, and the sum of all totals."""
        return tuple(
            self.replies.agg(
                *(F.zeroifnull(F.sum(name)) for name in ("keys", "total"))
            ).first()
        )


class TextBlocks:
    """Rows with a `text` column, grouped into blocks. Blocks are materialized so that task retries see the same rows."""

    def __init__(self, texts: DataFrame):
        block_bytes = int(
            texts.sparkSession.conf.get(BLOCK_BYTES_KEY, str(DEFAULT_BLOCK_BYTES))
        )
        blocks = map_texts(
            texts, tallies.store_block, "words long, content binary", block_bytes
        )
        self._table = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        self._count, self.total_words = self._table.agg(
            F.count("*"), F.zeroifnull(F.sum("words"))
        ).first()

    def map(
        self,
        kernel: Callable[..., dict],
        schema: str,
        given: Sequence[ShardResults] = (),
    ) -> DataFrame:
        """Apply `kernel(rows, *totals)` to each block and return its output columns.

        For each aggregation in `given`, the kernel receives the totals of the block's distinct keys, in ascending
        key order.
        """
        return self._visit(kernel, schema, given).drop("block")

    def tally(
        self,
        mapper: Callable[..., tuple[np.ndarray, np.ndarray]],
        expected_entries: int,
        reducer: np.ufunc = np.add,
        key_type: str = "u8",
        given: Sequence[ShardResults] = (),
    ) -> ShardResults:
        """Reduce by key the (keys, values) arrays that `mapper(rows, *totals)` emits for each block.

        Keys are hashes: unsigned 64-bit integers, or fixed-length byte strings such as "S16".
        """
        n_tasks = self._tasks(expected_entries / _ENTRIES_PER_TASK)
        kernel = partial(tallies.address, mapper, reducer, n_tasks * _SHARDS_PER_TASK)
        partials = self._visit(
            kernel, "shard long, keys binary, values binary", given
        ).repartition(n_tasks, "shard")
        # Replay the partial aggregates through Spark's sort, which can spill to disk, so that each shard only
        # keeps its distinct keys in memory.
        replayed = partials.withColumn(
            "round", F.explode(F.lit([0, 1]))
        ).sortWithinPartitions("shard", "round")
        schema = "block long, shard long, content binary, keys long, total long"
        return ShardResults(
            materialize(
                replayed.mapInArrow(partial(tallies.answer, key_type, reducer), schema)
            )
        )

    def _visit(
        self, kernel: Callable[..., dict], schema: str, given: Sequence[ShardResults]
    ) -> DataFrame:
        sources = [
            self._table.withColumn("shard", F.lit(0)),
            *(result.replies for result in given),
        ]
        parts = [
            df.select("block", F.lit(i).alias("part"), "shard", "content")
            for i, df in enumerate(sources)
        ]
        combined = reduce(DataFrame.unionByName, parts)
        if given:
            combined = combined.repartition(
                self._tasks(self._count / _BLOCKS_PER_TASK), "block"
            )
            combined = combined.sortWithinPartitions("block", "part", "shard")
        return combined.mapInArrow(
            partial(tallies.visit_blocks, kernel, len(given)), f"{schema}, block long"
        )

    def _tasks(self, min_tasks: float) -> int:
        return max(
            math.ceil(min_tasks),
            self._table.sparkSession.sparkContext.defaultParallelism,
        )
