"""Pack examples into training sequences using vector bin packing.

Each sequence has three capacity limits: tokens, segments and loss tokens. The dot-product heuristic
(Panigrahy et al., "Heuristics for vector bin packing", 2011) fills one sequence at a time. Among the
pieces that fit, it picks the one whose demand vector best aligns with the remaining capacity.

``tokenize_and_split`` tokenises examples into pieces, ``pack_pieces`` assigns the pieces to sequences,
and ``build_sequences`` concatenates their token ids.
"""

from __future__ import annotations

import math
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import to_binary_array, to_byte_buffer
from tallyhouse.llm.tasks import (
    Columns,
    group_offsets,
    map_groups,
    map_texts,
    build_schema,
    whole_text,
)
from tallyhouse.llm.token_ids import (
    ID_BYTES,
    TEXT_BYTES_PER_CALL,
    WordEncoder,
    pack_ids,
)
from tallyhouse.llm.words import split_words
from tallyhouse.scratch import stage

_PIECE_COLUMNS = ("start", "length", "loss_tokens", "doc_tokens", "ids")
_FIRST_COMBINING_LEAD_BYTE = 0xCC
_TOKENIZER_PROBE_TEXTS = [
    " ".join(string.ascii_uppercase),
    *(f" The{char}same{char}{char} 3{char}" for char in map(chr, range(128))),
]


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def _lowercase_ascii(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z, except before a combining mark, where Unicode composition can depend on the case."""
    data, offsets = to_byte_buffer(texts)
    should_lower = (data >= ord("A")) & (data <= ord("Z"))
    should_lower[:-1] &= data[1:] < _FIRST_COMBINING_LEAD_BYTE
    return to_binary_array(data | should_lower.view(np.uint8) << 5, offsets)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes texts as packed token ids.

    If the tokenizer discards whitespace, each distinct word only needs to be encoded once. If it is also
    case-insensitive and splits off trailing punctuation, normalising the text leaves far fewer distinct
    words. Probe texts determine which of these fast paths match full-text encoding.
    """
    # Disable tokenizer parallelism, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_full_texts(texts: pa.Array) -> list[bytes]:
        return [pack_ids(*encode([text])) for text in texts.to_pylist()]

    def encode_by_word(texts: pa.Array, normalize: bool) -> list[bytes]:
        tokens = split_words(
            _lowercase_ascii(texts) if normalize else texts, before_marks=normalize
        )
        return word_encoder.encode(tokens.to_arrow(), tokens.bounds).to_pylist()

    word_encoder = WordEncoder(encode)
    probe_texts = pa.array(
        [
            *_TOKENIZER_PROBE_TEXTS,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    fast_paths = (
        partial(encode_by_word, normalize=normalize) for normalize in (True, False)
    )
    return next(
        (
            encoder
            for encoder in fast_paths
            if encoder(probe_texts) == encode_full_texts(probe_texts)
        ),
        encode_full_texts,
    )


def tokenize_and_split(
    examples: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenise each example, splitting it only if it exceeds the limits of a single sequence.

    An example consists of its prompt (masked from the loss), its text and ``end_id``. ``tokenizer_path``
    points to a ``tokenizers`` library file. Special token strings in the input are encoded as plain text.

    Returns one row per piece with the id, ``start`` (offset within the example), ``length``, ``loss_tokens``
    (number of trailing tokens included in the loss), ``doc_tokens`` (example length) and the packed ``ids``.
    Other columns are dropped. Null texts and prompts are treated as empty, so every row yields at least
    ``end_id``, including duplicates and rows with a null id.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    end_bytes = pack_ids([end_id])

    def split_batch(batch: pa.RecordBatch) -> Columns:
        encode = _get_cached_encoder(definition)
        row_indices = []
        pieces = []
        for row_index, (prompt_ids, text_ids) in enumerate(
            zip(encode(batch["prompt"]), encode(batch["text"]))
        ):
            ids = prompt_ids + text_ids + end_bytes
            start, num_tokens = 0, len(ids) // ID_BYTES
            while start < num_tokens:
                loss_start = max(start, len(prompt_ids) // ID_BYTES)
                stop = min(
                    num_tokens, start + limits.tokens, loss_start + limits.loss_tokens
                )
                piece_ids = ids[start * ID_BYTES : stop * ID_BYTES]
                pieces.append(
                    (
                        start,
                        stop - start,
                        max(stop - loss_start, 0),
                        num_tokens,
                        piece_ids,
                    )
                )
                row_indices.append(row_index)
                start = stop
        return {"id": batch["id"].take(row_indices)} | dict(
            zip(_PIECE_COLUMNS, zip(*pieces))
        )

    prompt = whole_text(prompt_column) if prompt_column else F.lit("")
    input_df = examples.select(
        F.col(id_column).alias("id"),
        prompt.alias("prompt"),
        whole_text(text_column).alias("text"),
    )
    piece_fields = (
        "start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, ids binary"
    )
    return map_texts(
        input_df,
        split_batch,
        build_schema(input_df, ["id"], piece_fields),
        TEXT_BYTES_PER_CALL,
    ).withColumnRenamed("id", id_column)


def pack_by_dot_product(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and token offset. Ties go to the earliest piece.

    Demands and remaining capacity are normalised by their limits. Each of the three dimensions is weighted
    by its mean demand, so the scarcest resource dominates the score.
    """
    capacity = np.array(astuple(limits))
    demands = np.stack((lengths, np.ones_like(lengths), loss_tokens))
    if (demands > capacity[:, None]).any():
        raise ValueError("A piece exceeds the limits of a whole sequence.")
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / capacity)[:, None]
    )
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    is_unassigned = np.ones(len(lengths), bool)
    sequence_index = 0
    remaining = capacity
    for _ in range(len(lengths)):
        is_candidate = (
            is_unassigned & (lengths <= remaining[0]) & (loss_tokens <= remaining[2])
        )
        if not (remaining[1] and is_candidate.any()):
            is_candidate = is_unassigned
            sequence_index = sequence_index + 1
            remaining = capacity
        best = ((remaining.astype(float) @ weighted_demands) * is_candidate).argmax()
        sequence_indices[best], offsets[best], is_unassigned[best] = (
            sequence_index,
            limits.tokens - remaining[0],
            False,
        )
        remaining = remaining - demands[:, best]
    return sequence_indices, offsets


def pack_pieces(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 2048
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece, based on its ``length`` and ``loss_tokens``.

    Pieces are hash-partitioned into pools of about ``pool_size`` rows, which mixes sources and avoids key
    skew. Each pool is packed independently, so only its last sequence can be underfilled for lack of
    pieces. Sequence ids are unique but not consecutive, and pieces within a sequence are contiguous.

    Other columns are passed through, so drop ``ids`` first if you only need the packing plan. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. Null sizes are treated as 0, duplicate rows are
    packed as separate pieces, and empty input gives empty output.
    """
    size_columns = [
        F.zeroifnull(name).cast("bigint").alias(name)
        for name in ("length", "loss_tokens")
    ]
    pieces = pieces.drop("sequence_id", "offset")
    # Materialise the row ids first so that partitioning and packing are deterministic across task retries.
    indexed_df = stage(
        pieces.select(
            F.struct("*").alias("piece"),
            *size_columns,
            F.monotonically_increasing_id().alias("row"),
        )
    )
    num_pools = max(1, math.ceil(indexed_df.count() / pool_size))

    def pack_pools(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start, stop in pairwise(group_offsets(batch, ["pool"])):
            pool = batch[start:stop]
            sequence_indices, offsets = pack_by_dot_product(
                pool["length"].to_numpy(), pool["loss_tokens"].to_numpy(), limits
            )
            sequence_ids = sequence_indices * num_pools + pool["pool"].to_numpy()
            yield {
                "piece": pool["piece"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }

    pooled_df = indexed_df.withColumn(
        "pool", F.pmod(F.xxhash64("row"), F.lit(num_pools))
    )
    schema = build_schema(pooled_df, ["piece"], "sequence_id bigint, offset bigint")
    return map_groups(pooled_df, ["pool"], pack_pools, schema, order=["row"]).select(
        "piece.*", "sequence_id", "offset"
    )


def build_sequences(packed_pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per ``sequence_id`` with its packed, unpadded ``ids`` and ordered ``segments``.

    Each segment has ``offset``, ``length`` and ``loss_tokens`` for building attention and loss masks,
    plus the id and ``start`` for tracing it back to its source example.
    """
    segment = F.struct("offset", "length", "loss_tokens", id_column, "start")
    grouped_df = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(segment.alias("segment"), "ids"))).alias(
            "parts"
        )
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), F.col("parts.segment").alias("segments")
    )
