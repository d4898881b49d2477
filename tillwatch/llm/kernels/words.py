"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tillwatch.llm.kernels.arrays import lengths_to_offsets, offsets_to_row_indices

_SPACE_BYTE = ord(" ")
_WHITE_SPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_LOWER_CASE = bytes(range(256)).lower()

# Byte translation tables that define word boundaries by mapping separators to spaces.
CASE_PRESERVING_TABLE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWER_CASE_TABLE = CASE_PRESERVING_TABLE.translate(_LOWER_CASE)
ALPHANUMERIC_TABLE = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).translate(_LOWER_CASE)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words up to this length use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
# The increment and multipliers of the SplitMix64 generator.
_ODD, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer, a seed-dependent pseudorandom permutation of the 64-bit integers."""
    values = values + np.uint64((seed + 1) * int(_ODD) % 2**64)
    values ^= values >> np.uint64(30)
    values *= _MIX_A
    values ^= values >> np.uint64(27)
    values *= _MIX_B
    values ^= values >> np.uint64(31)
    return values


def _reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeated doubling. The input is zero-padded at the end."""
    values = np.concatenate([values, np.zeros(width - 1, values.dtype)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def hash_ngrams(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Return the hash of the `width`-word n-gram starting at each position."""
    return _reduce_windows(
        hashes, width, lambda left, right: mix64(left * _ODD + right, seed)
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of the `width` values starting at each position."""
    return _reduce_windows(values, width, np.minimum)


class TokenizedTexts:
    """A batch of texts split into words and stored as flat arrays. Null texts have no words.

    `starts` and `ends` are the words' byte offsets in `data`. Text `i` begins at byte `text_starts[i]` and
    contains the words from `bounds[i]` up to, but not including, `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        is_word_byte = self.data != _SPACE_BYTE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return offsets_to_row_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        hashes = mix64(
            self.leading_bytes(self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * _MIX_A
        )
        long_words = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            next_bytes = self.leading_bytes(
                self.starts[long_words] + offset, self.lengths[long_words] - offset
            )
            hashes[long_words] = mix64(hashes[long_words] ^ next_bytes)
            long_words = long_words[self.lengths[long_words] > offset + 8]
        for word_idx in long_words:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def leading_bytes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return strided_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of every `width`-word window that fits within a single text."""
        last_starts = np.repeat(self.bounds[1:] - width, self.counts)
        return np.flatnonzero(np.arange(len(last_starts)) <= last_starts)
