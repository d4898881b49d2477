"""Test substring deduplication against a brute-force reference that indexes every window."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    split,
    sliding_windows,
)
from tests.support import assert_same_rows
from tillwatch.llm.kernels.repeats import WindowSketch
from tillwatch.llm.kernels.tallies import reduce_by_key
from tillwatch.llm.substrings import remove_repeated_passages


def brute_force_substring_dedup(rows, width):
    def rank(doc_id):
        return math.inf if doc_id is None else doc_id

    min_ranks = {}
    for doc_id, text in sorted(rows, key=lambda row: -rank(row[0])):
        min_ranks |= dict.fromkeys(sliding_windows(split(text), width), rank(doc_id))
    for doc_id, text in rows:
        words = split(text)
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if min_ranks[window] < rank(doc_id)
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed), sorted(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


@pytest.mark.parametrize(
    "width, sketch", [(50, {}), (6, {"sketch_depth": 1, "counters_per_update": 1})]
)
def test_matches_brute_force_despite_sketch_collisions(
    spark, small_blocks, width, sketch
):
    passage = random_text("shared", 120).split()
    overlapping_rows = [
        (
            n,
            f"{random_text(n, n % 3)} {' '.join(passage[n : 2 * n + 40])}\n{random_text(-n, n % 4)}",
        )
        for n in range(30)
    ]
    rows = (
        EDGE_CASE_ROWS
        + overlapping_rows
        + [(100 + n, random_text(n, 80, 2)) for n in range(9)]
        + [(200, "a " * 60), (201, "a " * 49)]
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [i for span in row.removed for i in range(*span)],
            split(row.text),
        )
        for row in remove_repeated_passages(
            create_documents_df(spark, rows), width, **sketch
        ).collect()
    ]
    assert_same_rows(actual, brute_force_substring_dedup(rows, width))


def test_preserves_whitespace_and_passthrough_columns(spark):
    rows = [
        (1, "a b c"),
        (2, "é\tx\n\na b  c\nyy  z a b c\n"),
        (3, None),
        (4, "p q r p q r"),
        (5, "A b c"),
    ]
    cleaned = sorted(
        remove_repeated_passages(
            create_documents_df(spark, rows), 3, carry=["score", "carried"]
        ).collect()
    )
    assert [row.text for row in cleaned] == [
        "a b c",
        "é\tx\n\nyy  z ",
        None,
        "p q r p q r",
        "A b c",
    ]
    assert {row.carried for row in cleaned} == {("clash", "clash")}


def test_sketch_has_low_false_positive_rate():
    batch = pa.record_batch(
        {"doc_id": range(20), "text": [random_text(seed, 2_000) for seed in range(20)]}
    )
    sketch = WindowSketch(window=50, depth=3, width_bits=15)
    candidates, _ = sketch.suspects(
        batch, reduce_by_key(*sketch.updates(batch), np.add)[1]
    )
    assert len(candidates) < 0.01 * 20 * 2_000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
