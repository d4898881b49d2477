"""Test winnowing-based overlap detection against a brute-force search for every benchmark n-gram."""

import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower,
    random_text,
    sliding_windows,
)
from tests.support import assert_same_rows, rows_of
from tillwatch.llm.decontamination import find_benchmark_overlap
from tillwatch.llm.kernels.winnowing import Winnowing

QUESTION = random_text("question", 30).split()
BENCHMARK_ITEMS = [
    *[(1, " ".join(QUESTION))] * 2,
    (10, " ".join(QUESTION[15:]).upper()),
    (2, "Äpfel"),
    (3, "one, ONE!"),
    (4, " ".join(random_text("twice", 70).split()[:9])),
    (5, "echo " * 14),
    (None, random_text("nameless", 12)),
    (6, None),
    (7, "?!"),
    *((20 + seed, random_text(seed, 25, 2)) for seed in range(6)),
]
DOCUMENT_ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            n,
            f"{random_text(n, n % 3)} {'-'.join(QUESTION[n : n + 8 + n % 5])}. {random_text(-n, n % 2)}",
        )
        for n in range(25)
    ),
    *((100 + n, random_text(50 + n, 60, 2)) for n in range(12)),
    (200, "echo " * 9),
    (201, "Echo; " * 40 + random_text("nameless", 12)),
    (202, "Äpfel"),
]


def brute_force_overlap(width):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in BENCHMARK_ITEMS:
        for ngram in sliding_windows(
            tokenize(text), min(width, len(tokenize(text))) or 1
        ):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in DOCUMENT_ROWS:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions = hit_positions | set(range(start, start + size))
                    item_ids = item_ids | item_ids_by_ngram[ngram]
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(item_ids - {None})
        )


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "winnowing, bitmap_bits", [(Winnowing(), 26), (Winnowing(7, 2), 6)]
)
def test_overlap_matches_brute_force(spark, winnowing, bitmap_bits):
    overlap_df = find_benchmark_overlap(
        create_documents_df(spark, DOCUMENT_ROWS),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        winnowing,
        bitmap_bits,
    )
    assert_same_rows(rows_of(overlap_df), brute_force_overlap(winnowing.window))


def test_handles_benchmark_too_large_to_broadcast(spark, split_heavy_keys):
    assert_same_rows(
        rows_of(
            find_benchmark_overlap(
                create_documents_df(spark, DOCUMENT_ROWS),
                create_benchmark_df(spark, BENCHMARK_ITEMS),
            )
        ),
        brute_force_overlap(10),
    )


def test_handles_empty_inputs(spark):
    assert (
        rows_of(
            find_benchmark_overlap(
                create_documents_df(spark, []),
                create_benchmark_df(spark, BENCHMARK_ITEMS),
            )
        )
        == []
    )
    assert rows_of(
        find_benchmark_overlap(
            create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
        )
    ) == [(1, 2, (), ())]
