"""Benchmark contamination detection in training documents, using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Two texts that share a full window of words select the same minimum hash from it. Joining on these fingerprints
therefore finds every shared window, and extending each candidate word by word filters out false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import alias_columns
from tillwatch.llm.corpus import (
    map_texts,
    materialize,
    select_texts,
    extend_schema_with_passthrough,
)
from tillwatch.llm.kernels.winnowing import Winnowing
from tillwatch.operators.skew import LookupTable

_SEED_SCHEMA = "struct<fingerprint: long, position: long, before: array<long>, onward: array<long>>"


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    winnowing: Winnowing = Winnowing(),
    bitmap_bits: int = 26,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find the windows of words that each document shares with a benchmark item (`item_id`, `text`).

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters. An item shorter than the window
    must match in full. The result has `n_words`, the sorted positions of the matched words (`hit_words`) and the
    sorted ids of the matched `items`. A bitmap of 2 ** `bitmap_bits` bits filters out fingerprints that can't
    match before the join; its size only affects performance.

    Null texts and texts with no words never match, on either side. Duplicate documents and documents with null ids
    each get their own output row. Duplicate items are listed once, and an item with a null id contributes to
    `hit_words` but not to `items`.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("string"))
    schema = f"item_id {items.dtypes[0][1]}, needed long, seed {_SEED_SCHEMA}"
    context = alias_columns(
        item_before=F.col("seed.before"), item_onward=F.col("seed.onward")
    )
    item_index = map_texts(items, winnowing.item_fingerprints, schema)
    item_index = LookupTable(
        item_index.select("seed.fingerprint", "item_id", "needed", *context),
        ["fingerprint"],
    )

    short_lengths = (
        item_index.table.filter(F.col("needed") < winnowing.window)
        .select("needed")
        .distinct()
    )
    bitmap = spark.sparkContext.broadcast(_build_bitmap(item_index.table, bitmap_bits))
    find_seeds = partial(
        winnowing.document_seeds,
        bitmap,
        [length for (length,) in short_lengths.collect()],
    )
    texts = select_texts(documents, carry)
    doc_seeds = map_texts(
        texts,
        find_seeds,
        extend_schema_with_passthrough(
            f"doc_id long, n_words long, seeds array<{_SEED_SCHEMA}>", texts
        ),
    )
    doc_seeds = materialize(
        doc_seeds.withColumn("row", F.monotonically_increasing_id())
    )

    matches = _extend_seed_matches(
        item_index.join(doc_seeds.select("row", F.inline("seeds")), "inner")
    )
    # Most documents have no seeds, so they bypass the join to avoid a shuffle.
    has_seeds = F.size("seeds") > 0
    result = doc_seeds.filter(has_seeds).join(matches, "row", "left")
    result = result.unionByName(
        doc_seeds.filter(~has_seeds), allowMissingColumns=True
    ).drop("row", "seeds")
    return result.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "items")}
    )


def _build_bitmap(fingerprints: DataFrame, n_bits: int) -> np.ndarray:
    """Build a membership bitmap indexed by the lowest `n_bits` bits of each fingerprint."""
    bit = F.col("fingerprint").bitwiseAND(2**n_bits - 1)
    masks = fingerprints.groupBy(F.shiftright(bit, 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, int(fingerprint & 63))"))
    )
    indices, values = (column.to_numpy() for column in masks.toArrow().columns)
    bitmap = np.zeros(2**n_bits // 64, np.int64)
    bitmap[indices] = values
    return bitmap


def _extend_seed_matches(hits: DataFrame) -> DataFrame:
    """Extend each seed match in both directions and aggregate those that span a full window by document."""

    def count_matches(side: str) -> Column:
        is_equal = F.zip_with(
            side, f"item_{side}", lambda doc_word, item_word: doc_word == item_word
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    bounds = alias_columns(
        start=F.col("position") - count_matches("before"),
        end=F.col("position") + count_matches("onward"),
    )
    spans = hits.select("row", "item_id", "needed", *bounds).filter(
        F.col("end") - F.col("start") >= F.col("needed")
    )
    positions = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda span: F.sequence(span.start, span.end - 1),
    )
    hit_words = F.sort_array(F.array_distinct(F.flatten(positions)))
    return spans.groupBy("row").agg(
        *alias_columns(
            hit_words=hit_words, items=F.sort_array(F.collect_set("item_id"))
        )
    )
