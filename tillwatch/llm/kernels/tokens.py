"""Tokenize texts and split their token ids into chunks that fit the sequence length."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from tillwatch.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_positions,
    offsets_to_row_indices,
)

TOKEN_ID_DTYPE = "<u4"

_MOST_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 512
# Rare sentinel inserted between the words in one tokenizer call, so the resulting ids can be split by word.
_WORD_SEPARATOR = " \x01 "


class TextEncoder:
    """Encodes whole texts with a tokenizer loaded from its JSON definition."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        ids = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its ids. Intended for tokenizers that split on and drop whitespace."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.string())
        self._spellings = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.take(word_lists.offsets).to_numpy(),
        )

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's token ids. The cache keeps the earliest words, which tend to include the frequent ones."""
        query_idx = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[query_idx[query_idx >= 0]] = np.flatnonzero(query_idx >= 0)
        new_words = unique_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))

        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        token_ids = pa.concat_arrays([self._spellings, *map(self._spell, batches)])
        if len(token_ids) <= _MOST_REMEMBERED_WORDS:
            self._words, self._spellings = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )
        return token_ids.take(cache_idx)

    def _spell(self, words: pa.Array) -> pa.Array:
        """Tokenize the words in one call, falling back to one call per word if the separators cannot be identified."""
        separator_ids = self._ids(_WORD_SEPARATOR)
        ids = self._ids(_WORD_SEPARATOR.join(["", *words.to_pylist(), ""]))
        separator_positions = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
        )
        if len(separator_positions) != len(words) + 1:
            return to_list_array(*super().encode(words))
        return to_list_array(
            np.delete(ids, separator_positions),
            separator_positions - np.arange(len(separator_positions)),
        )


def cut_into_pieces(
    encoder: Broadcast, end_id: int, capacity: int, rows: pa.RecordBatch
) -> dict:
    """Tokenize each text, append `end_id`, and split into chunks of `capacity` ids. The last chunk may be shorter."""
    ids, offsets = encoder.value.encode(rows["text"].fill_null(""))
    ids = np.insert(ids, offsets[1:], end_id)
    token_counts = np.diff(offsets).astype(np.int64) + 1
    chunk_offsets = lengths_to_offsets(-(-token_counts // capacity))
    doc_idx = offsets_to_row_indices(chunk_offsets)
    starts = offsets_to_positions(chunk_offsets) * capacity
    lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
    return {
        "doc_id": rows["doc_id"].take(doc_idx),
        "start": starts,
        "length": lengths,
        "doc_tokens": token_counts[doc_idx],
        "ids": to_binary_array(
            ids.astype(TOKEN_ID_DTYPE, copy=False), lengths_to_offsets(lengths)
        ),
    }
