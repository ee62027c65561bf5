"""Byte-level byte-pair encoding (BPE) from a rank table, producing the same token ids as tiktoken.

A regex pre-tokenises the text into pieces. Within a piece, the adjacent pair whose concatenation has the
lowest rank is merged first, with ties going to the leftmost pair. A segment tree over byte positions keeps
that pair at its root, so encoding a piece of n bytes takes O(n log n) steps, even for very long pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, to_byte_buffer
from tallyhouse.llm.tasks import make_text_udf, whole_text
from tallyhouse.llm.token_ids import ID_BYTES, TEXT_BYTES_PER_CALL, WordEncoder

# Standard byte-level BPE pre-tokeniser: contractions, then runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# All characters with this UTF-8 lead byte are letters, except the two symbols with these continuation bytes.
_LATIN_LEAD_BYTE = 0xC3
_TIMES_SIGN = 0x97
_DIVISION_SIGN = 0xB7


def merge_piece(
    piece: bytes, ranks: Mapping[bytes, int], sentinel_rank: int
) -> list[int]:
    """Apply BPE merges to one piece and return its token ids. ``sentinel_rank`` must exceed every rank.

    Leaf ``num_leaves + i`` represents the token starting at byte ``i``. Its key is ``rank * num_leaves + i``, where
    ``rank`` is that of the token merged with the next one, so the minimum key is the leftmost lowest-ranked pair.
    """
    if piece in ranks:
        return [ranks[piece]]
    length, get_rank = len(piece), ranks.get
    num_leaves = 1 << (length - 1).bit_length()
    sentinel_key = sentinel_rank * num_leaves
    tree = [sentinel_key] * (2 * num_leaves)
    for start in range(length - 1):
        tree[num_leaves + start] = (
            get_rank(piece[start : start + 2], sentinel_rank) * num_leaves + start
        )
    for node in range(num_leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(start: int, rank: int) -> None:
        node = num_leaves + start
        min_key = rank * num_leaves + start
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    next_start = list(range(1, length + 1))
    prev_start = list(range(-1, length))
    while tree[1] < sentinel_key:
        start = tree[1] % num_leaves
        middle = next_start[start]
        end = next_start[start] = next_start[middle]
        prev_start[end] = start
        update(middle, sentinel_rank)
        if start:
            update(
                prev_start[start],
                get_rank(piece[prev_start[start] : end], sentinel_rank),
            )
        update(
            start,
            (
                get_rank(piece[start : next_start[end]], sentinel_rank)
                if end < length
                else sentinel_rank
            ),
        )

    ids, start = [], 0
    while start < length:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def _find_guaranteed_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries between adjacent bytes where ``SPLIT_PATTERN`` splits in any context.

    Most spans between these splits are single pieces that are already cached, so they skip the regex entirely.
    """
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_letter[1:] |= (
        (data[:-1] == _LATIN_LEAD_BYTE)
        & (data[1:] != _TIMES_SIGN)
        & (data[1:] != _DIVISION_SIGN)
    )
    is_visible = is_letter | (data > ord(" ")) & (data <= ord("~"))
    is_newline = data == ord("\n")
    is_word_end = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split = is_word_end | is_visible[:-1] & (is_newline[1:] | (data[1:] == ord(" ")))
    is_split[1:] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_split


class BytePairCodec:
    """BPE encoder and decoder. Each line of the rank file holds a Base64 token and its rank, which is also its id."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        fields = rank_file.split()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte."
            )
        sentinel_rank = max(ranks.values()) + 1
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(sentinel_rank + 1)], pa.binary()
        )
        find_pieces = regex.compile(pattern).finditer

        def encode_word(word: str) -> list[int]:
            return [
                id_
                for match in find_pieces(word)
                for id_ in merge_piece(match[0].encode(), ranks, sentinel_rank)
            ]

        self._words = WordEncoder(lambda words: map(encode_word, words))
        self._has_sure_cuts = pattern == SPLIT_PATTERN

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, text_offsets = to_byte_buffer(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._has_sure_cuts:
            is_split[1:-1] = _find_guaranteed_splits(data)
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        return self._words.encode(
            to_binary_array(data, split_offsets),
            np.searchsorted(split_offsets, text_offsets),
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes, or to null if it contains an out-of-vocabulary id."""
        data, offsets = to_byte_buffer(packed)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"Packed ids take {ID_BYTES} bytes each.")
        tokens = self._tokens.take(np.minimum(data.view("<u4"), len(self._tokens) - 1))
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets // ID_BYTES, tokens), pa.scalar(b"")
        )


@lru_cache(maxsize=1)
def _get_cached_codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    """Return one codec per Python worker, so its cache of encoded pieces is reused across tasks."""
    return BytePairCodec(rank_file, pattern)


def encode_texts(
    docs: DataFrame,
    rank_path: str | Path,
    text_column: str = "text",
    ids_column: str = "ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add or replace ``ids_column`` with the token ids of each full text, packed in the ``token_ids`` format.

    The rank file is shipped in the task closure, and no shuffle is needed. Special tokens are encoded as
    ordinary text. Null or empty text produces no ids. Every row is encoded, including duplicates.
    """
    rank_file = Path(rank_path).read_bytes()
    encode_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _get_cached_codec(rank_file, pattern).encode(texts),
        "binary",
        TEXT_BYTES_PER_CALL,
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each Python UDF that reads the ids.
    return docs.withColumn(
        ids_column, encode_udf.asNondeterministic()(whole_text(text_column))
    )


def decode_ids(
    df: DataFrame,
    rank_path: str | Path,
    ids_column: str = "ids",
    bytes_column: str = "decoded",
) -> DataFrame:
    """Add or replace ``bytes_column`` with the bytes decoded from the packed token ids.

    The output is binary because a chunk of text may end mid-character. Null input is treated as empty, and an
    out-of-vocabulary id makes the result null.
    """
    rank_file = Path(rank_path).read_bytes()
    decode_udf = make_text_udf(
        df.sparkSession,
        lambda ids: _get_cached_codec(rank_file, SPLIT_PATTERN).decode(ids),
        "binary",
    )
    return df.withColumn(bytes_column, decode_udf(F.coalesce(ids_column, F.lit(b""))))


def round_trip_texts(
    docs: DataFrame, rank_path: str | Path, text_column: str = "text"
) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids`` into one UDF, using one Python worker per task instead of two."""
    rank_file = Path(rank_path).read_bytes()

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = _get_cached_codec(rank_file, SPLIT_PATTERN)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    round_trip_udf = make_text_udf(
        docs.sparkSession,
        encode_and_decode,
        "struct<ids:binary,decoded:binary>",
        TEXT_BYTES_PER_CALL,
    )
    result = round_trip_udf(whole_text(text_column))
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
