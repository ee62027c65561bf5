"""Vectorised tokenisation and hashing of text batches, without creating a Python object per token."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    splitmix64,
    offsets_to_segment_ids,
    concat_ranges,
)

LOWER = 1
UPPER = 2
DIGIT = 4
NOT_HEX = 8
NOT_ASCII = 16
_SPACE, _JOINING, _SINGLE = 0, 1, 2


def _get_char_flags(char: str) -> int:
    if not char.isascii():
        return NOT_ASCII
    flags = LOWER * char.islower() | UPPER * char.isupper() | DIGIT * char.isdigit()
    return flags | NOT_HEX * (char.isalpha() and char not in string.hexdigits)


_CHAR_FLAGS = bytes(_get_char_flags(chr(byte)) for byte in range(256))
_WORD_ROLES = bytes(
    _SPACE if chr(byte) in string.whitespace else _JOINING for byte in range(256)
)
_TOKEN_ROLES = bytes(
    role if role == _SPACE or flags else _SINGLE
    for role, flags in zip(_WORD_ROLES, _CHAR_FLAGS)
)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

# Minimum token length of each length bucket.
_LENGTH_BUCKET_STARTS = (1, 2, 4, 6, 8, 12, 16, 20, 24, 32, 40, 64)
_LENGTH_TO_BUCKET = np.searchsorted(
    _LENGTH_BUCKET_STARTS[1:], np.arange(_LENGTH_BUCKET_STARTS[-1] + 1), "right"
)
NUM_LENGTH_BUCKETS = len(_LENGTH_BUCKET_STARTS)
NUM_SHAPES = 128 + 2 * NOT_ASCII * NUM_LENGTH_BUCKETS


def _translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def bucketize_lengths(lengths: np.ndarray) -> np.ndarray:
    """Map each length to a bucket index below ``NUM_LENGTH_BUCKETS``."""
    return _LENGTH_TO_BUCKET.take(lengths, mode="clip")


@dataclass(frozen=True)
class Tokens:
    """Tokens as byte ranges of ``data``, with per-text token offsets (``bounds``) and byte offsets (``text_bounds``)."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each token in bytes."""
        return self.ends - self.starts

    @cached_property
    def byte_traits(self) -> np.ndarray:
        """A bitmask of the ``LOWER``, ``UPPER``, ``DIGIT``, ``NOT_HEX`` and ``NOT_ASCII`` flags for each byte."""
        return _translate(self.data, _CHAR_FLAGS)

    @cached_property
    def traits(self) -> np.ndarray:
        """The bitwise OR of the character flags in each token. Punctuation has no flags."""
        return np.bitwise_or.reduceat(self.byte_traits, self.starts)

    def to_arrow(self) -> pa.Array:
        """Return the tokens as an Arrow binary array."""
        with_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack((self.starts, self.ends)), len(self.data)),
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def shapes(self) -> np.ndarray:
        """Return a shape id below ``NUM_SHAPES`` per token: ASCII code for punctuation, flags and length for words."""
        word_shapes = (
            128
            + self.traits.astype(np.int64) * NUM_LENGTH_BUCKETS
            + bucketize_lengths(self.lengths)
        )
        return np.where(self.traits, word_shapes, self.data[self.starts])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each token, ignoring ASCII case."""
        padded = self.data.tobytes().lower() + bytes(8)
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            blocks = uint64_windows[starts] & _PREFIX_BYTE_MASKS.take(
                remaining, mode="clip"
            )
            return splitmix64(blocks + remaining.view(np.uint64) * _GOLDEN_RATIO)

        hashes = hash_blocks(self.starts, self.lengths)
        long_tokens = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_tokens] - 1) >> 3
        token_indices = np.repeat(long_tokens, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_blocks(
            self.starts[token_indices] + offsets, self.lengths[token_indices] - offsets
        )
        hashes[long_tokens] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes


def _tokenize(texts: pa.Array, role_table: bytes, before_marks: bool = False) -> Tokens:
    data, text_offsets = to_byte_buffer(texts)
    roles = _translate(data, role_table)
    is_word_byte = roles == _JOINING
    is_non_space = roles != _SPACE
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
    if before_marks:
        flags = _translate(data, _CHAR_FLAGS)
        is_boundary[1:-1] |= (flags[:-1] & (LOWER | UPPER) > 0) & (flags[1:] == 0)
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_non_space & is_boundary[:-1])
    ends = np.flatnonzero(is_non_space & is_boundary[1:]) + 1
    return Tokens(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def split_words(texts: pa.Array, before_marks: bool = False) -> Tokens:
    """Split on ASCII whitespace. With ``before_marks``, also split where punctuation follows an ASCII letter."""
    return _tokenize(texts, _WORD_ROLES, before_marks)


def split_tokens(texts: pa.Array) -> Tokens:
    """Split like ``split_words``, but make each punctuation mark (any other non-alphanumeric ASCII) its own token."""
    return _tokenize(texts, _TOKEN_ROLES)


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Update each sequence hash with its next element from ``following``."""
    return splitmix64(hashes * _GOLDEN_RATIO + following)
