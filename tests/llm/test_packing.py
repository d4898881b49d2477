"""Test packing plans against an exhaustive subset search, and packed token IDs against direct tokenizer output."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, read_sample_rows
from tests.support import assert_same_rows, get_data_dir
from tillwatch.llm import queries
from tillwatch.llm.kernels import tokens
from tillwatch.llm.packing import assemble_sequences, pack_documents, plan_sequences

# Synthetic text with contractions, combining marks, a final sigma, unusual whitespace and a special token literal.
EDGE_CASE_TEXT = "It's 'S we'll ́e é ΟΔΟΣ Σ a\x1cb\x85c  12,5% x<|endoftext|>y ﻿"


def get_tokenizer_path(name="word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_segments(rows, capacity, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            segment = token_ids[start : start + capacity]
            yield doc_id, start, len(segment), len(token_ids), segment.tobytes()


def get_sequence_lengths(segments) -> list[int]:
    """Return each sequence's token count, asserting consecutive sequence IDs from 0 and no gaps or overlaps."""
    spans_by_sequence = defaultdict(list)
    for segment in segments:
        spans_by_sequence[segment.sequence_id].append((segment.offset, segment.length))
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(length for _, length in spans) for spans in spans_by_sequence.values()]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_planned_sequence_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in plan_sequences(Counter(lengths), 20):
        for _ in range(repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            totals = {
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            }
            assert pattern <= remaining and sum(pattern.elements()) == max(
                total for total in totals if total <= 20
            )
            remaining -= pattern
    assert not remaining


def test_word_cache_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED_WORDS", 12)
    tokenizer_json = Tokenizer.from_file(get_tokenizer_path()).to_str()
    word_encoder = tokens.WordEncoder(tokenizer_json)
    text_encoder = tokens.TextEncoder(tokenizer_json)
    chunks = (
        ["a b", "", " b  c "],
        [EDGE_CASE_TEXT, "c a"],
        [""],
        ["d \x01 e\x01"],
        [EDGE_CASE_TEXT.upper(), EDGE_CASE_TEXT],
    )
    for texts in map(pa.array, chunks):
        assert [array.tolist() for array in word_encoder.encode(texts)] == [
            array.tolist() for array in text_encoder.encode(texts)
        ]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packs_edge_cases_and_skewed_lengths(spark, name, by_word):
    rows = [
        *EDGE_CASE_ROWS,
        (0, EDGE_CASE_TEXT),
        (1, "a " * 99),
        *((doc_id, "the same three") for doc_id in range(2, 700)),
    ]
    segments = pack_documents(
        create_documents_df(spark, rows), get_tokenizer_path(name), 1, 100, by_word
    ).collect()
    assert_same_rows(
        [segment[:5] for segment in segments],
        expected_segments(rows, 100, get_tokenizer_path(name)),
    )
    assert max(get_sequence_lengths(segments)) == 100


def test_packs_sample_corpus_with_low_padding_overhead(spark):
    segments = queries.sequence_packing(spark, get_data_dir("sf0.001")).collect()
    expected = expected_segments(
        read_sample_rows("sf0.001", "documents", "doc_id", "text"),
        2048,
        get_tokenizer_path(),
    )
    expected = [
        (*segment[:3], zlib.crc32(segment[4]), segment[3]) for segment in expected
    ]
    assert_same_rows([segment[:5] for segment in segments], expected)
    lengths = get_sequence_lengths(segments)
    assert max(lengths) == 2048 and len(lengths) <= sum(lengths) / 2048 + 2


def test_pads_sequences_unless_length_is_power_of_two(spark):
    segments_df = pack_documents(
        create_documents_df(spark, [(1, "a " * 7), (2, "a " * 5), (3, "a a")]),
        get_tokenizer_path(),
        1,
        10,
    )
    first, second = (
        assemble_sequences(segments_df, 10, padding_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    [token_id] = Tokenizer.from_file(get_tokenizer_path()).encode("a").ids
    assert np.frombuffer(first.ids, "<u4").tolist() == [token_id] * 7 + [1]
    assert np.frombuffer(second.ids, "<u4").tolist() == [token_id] * 5 + [
        1,
        token_id,
        token_id,
        1,
        7,
    ]
    assert (second.n_tokens, second.doc_ids, second.lengths) == (9, [2, 3], [6, 3])


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), get_tokenizer_path(), 1
        ).collect()
        == []
    )
