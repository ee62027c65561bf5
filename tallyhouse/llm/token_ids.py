"""Token ids packed as little-endian unsigned 32-bit integers, the binary format that trainers memory-map."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, to_byte_buffer

ID_BYTES = 4
# Every ``WordEncoder`` call scans the whole word cache, so pass about this much text to amortise the cost.
TEXT_BYTES_PER_CALL = 2 << 20


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialise token ids to bytes."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> list[int]:
    """Deserialise token ids from bytes."""
    return list(struct.unpack(f"<{len(packed) // ID_BYTES}I", packed))


def count_ids(packed: Column | str) -> Column:
    """Return the number of token ids in each value of a binary column."""
    return (F.octet_length(packed) / ID_BYTES).cast("bigint")


class WordEncoder:
    """Encodes texts word by word and caches short words, since a few frequent words dominate a corpus.

    The cache holds at most ``capacity`` words in Arrow arrays, at roughly 40 bytes per word. When full, it evicts
    the most recently added words, because frequent words tend to be seen first.
    """

    _LONGEST_WORD = 48
    _WORDS_AT_ONCE = 1024

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[Sequence[int]]],
        capacity: int = 1_500_000,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known = self._learn(pa.array([], pa.binary()))

    def _learn(self, words: pa.Array) -> pa.Table:
        batches = batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), self._WORDS_AT_ONCE
        )
        packed = [
            pack_ids(ids)
            for batch in batches
            for ids in self._encode_words(list(batch))
        ]
        return pa.table({"word": words, "ids": pa.array(packed, pa.large_binary())})

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return the packed ids for each of ``unique_words``, encoding cache misses and caching the short ones."""
        indices = pc.index_in(self._known["word"], unique_words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_words)), hit_indices)
        new_entries = self._learn(unique_words.take(miss_indices))
        if cacheable := new_entries.filter(
            pc.less_equal(pc.binary_length(new_entries["word"]), self._LONGEST_WORD)
        ):
            is_full = len(self._known) + len(cacheable) > self._capacity
            retained = (
                self._known[: self._capacity * 3 // 4] if is_full else self._known
            )
            self._known = pa.concat_tables([retained, cacheable])[: self._capacity]
        ids = pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks])
        return ids.take(np.argsort(np.concatenate((hit_indices, miss_indices))))

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return the packed ids of each text, given the UTF-8 ``words`` and the ``offsets`` that group them by text."""
        # Otherwise the allocators would hold on to memory from earlier batches, on top of the word cache.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        dict_encoded = words.dictionary_encode()
        ids = (
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
            if len(words)
            else words
        )
        data, word_offsets = to_byte_buffer(ids)
        return to_binary_array(data, word_offsets[offsets])
