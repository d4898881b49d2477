"""Test executor-side kernels against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import lower, split, sliding_windows
from tillwatch.llm.kernels import tallies
from tillwatch.llm.kernels.arrays import to_binary_array, from_binary_array, map_chunks
from tillwatch.llm.kernels.words import (
    LOWER_CASE_TABLE,
    TokenizedTexts,
    hash_ngrams,
    sliding_minimum,
)

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "b", "\x00", "é", "😀", " ", "\n", "\x0b", "12345678", "x" * 31]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), LOWER_CASE_TABLE)
    expected = [
        ngram for text in texts for ngram in sliding_windows(split(lower(text)), width)
    ]
    hashes = hash_ngrams(tokenized.hashes, width)[
        tokenized.window_starts(width)
    ].tolist()
    assert tokenized.counts.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 9))
def test_sliding_minimum(values, width):
    expected = list(map(min, sliding_windows(values, width)))
    assert (
        sliding_minimum(np.array(values, np.uint64), width)[: len(expected)].tolist()
        == expected
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 300))
def test_map_chunks_yields_each_row_once(texts, chunk_size):
    batch = pa.record_batch({"text": pa.array(["skipped", *texts], pa.string())})[1:]
    chunks = map_chunks(lambda chunk: {"text": chunk["text"]}, chunk_size, [batch])
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_early_shard_merge_preserves_totals(monkeypatch):
    monkeypatch.setattr(tallies, "_MOST_WAITING", 2)

    def create_message(block, round_index):
        keys = np.arange(block, block + 3, dtype=np.uint64)
        offsets = np.array([0, 3])
        payload = {
            "keys": to_binary_array(keys, offsets),
            "values": to_binary_array(np.ones(3, np.int64), offsets),
        }
        return pa.record_batch(
            {"shard": [0], "round": [round_index], "block": [block], **payload}
        )

    messages = [
        create_message(block, round_index)
        for round_index in (0, 1)
        for block in range(4)
    ]
    replies = pa.concat_batches(list(tallies.answer("u8", np.add, messages)))
    assert from_binary_array(replies["content"], "i8")[0].tolist() == [
        1,
        2,
        3,
        2,
        3,
        3,
        3,
        3,
        2,
        3,
        2,
        1,
    ]
    assert (sum(replies["keys"].to_pylist()), sum(replies["total"].to_pylist())) == (
        6,
        12,
    )
