"""Test LSH forest near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower,
    random_text,
    split,
    sliding_windows,
)
from tests.support import assert_same_rows, rows_of
from tillwatch.llm.kernels.minhash import LSHForest
from tillwatch.llm.near_duplicates import group_near_duplicates
from tillwatch.operators.skew import TASK_ROWS_SETTING
from tillwatch.session import session_settings


def generate_corpus() -> list[tuple]:
    rng = random.Random(1)
    base_words = random_text("base", 150).split()
    chain_words = random_text("chain", 600).split()

    def create_variant(n_edits: int) -> str:
        edit_positions = set(rng.sample(range(len(base_words)), n_edits))
        return " ".join(
            f"x{rng.randrange(3)}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )

    texts = [
        # Variants with similarities on both sides of the threshold. The base text itself is excluded.
        *(create_variant(2 + i % 5) for i in range(120)),
        # A chain whose neighbours have a Jaccard similarity of exactly 0.75, plus a text that misses by one shingle.
        *(" ".join(chain_words[start : start + 74]) for start in range(0, 400, 10)),
        " ".join(chain_words[401:475]),
        *(
            f"{random_text('boilerplate', 60)} {random_text(i, 12 + i % 20)}"
            for i in range(60)
        ),
        *["an exact copy of a text of some length"] * 40,
        *["Two words", "two\tWORDS", "two words more", "two", "a " * 5, "a " * 50],
    ]
    return EDGE_CASE_ROWS + list(zip(rng.sample(range(1000), len(texts)), texts))


def brute_force_duplicate_groups(rows):
    def get_shingles(text):
        words = split(lower(text))
        return set(sliding_windows(words, min(len(words), 5) or 1))

    shingles_by_id = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles_by_id.items(), 2
    ):
        n_shared = len(left_shingles & right_shingles)
        if n_shared and 100 * n_shared >= 75 * (
            len(left_shingles) + len(right_shingles) - n_shared
        ):
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    return [
        (
            doc_id,
            len(get_shingles(text)),
            min(groups[doc_id]),
            min(groups[doc_id]) == doc_id,
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "forest, settings",
    [(LSHForest(), {}), (LSHForest(leaf_size=1), {TASK_ROWS_SETTING: "100"})],
    ids=["default", "crowded"],
)
def test_groups_match_brute_force(spark, forest, settings):
    rows = generate_corpus()
    with session_settings(spark, settings):
        actual = rows_of(
            group_near_duplicates(create_documents_df(spark, rows), forest=forest)
        )
    assert_same_rows(actual, brute_force_duplicate_groups(rows))


def test_handles_skewed_doc_id_when_ids_exceed_broadcast_limit(spark, monkeypatch):
    text = random_text("flood", 60)
    rows = [(1, text)] * 400 + [
        (2, f"{text} and more"),
        (3, random_text("other", 60)),
        (None, random_text("no id", 60)),
    ]
    monkeypatch.setattr("tillwatch.operators.skew._BROADCAST_BYTES_PER_TASK_ROW", 0)
    with session_settings(spark, {TASK_ROWS_SETTING: "100"}):
        actual = rows_of(group_near_duplicates(create_documents_df(spark, rows)))
    assert_same_rows(actual, brute_force_duplicate_groups(rows))


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []
