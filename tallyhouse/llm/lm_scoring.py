"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on the target documents and one on the background. Both use the same
vocabulary, order and smoothing, and the background counts are scaled to the size of the target, so
the difference reflects which corpus a text resembles rather than which corpus is larger::

    P(word) = (count(word) + 1) / (tokens + vocabulary)
    P(word | context) = (count(context word) + prior * P(word | shorter context)) / (count(context) + prior)

The vocabulary and n-gram counts are exact and grow with the corpus, so they are never collected on a single
node. Each block of documents sends its distinct words and their counts to hash-partitioned shards. Each shard
sums the counts and responds with the ids of the in-vocabulary words. The n-grams of these ids are then shuffled
the same way to look up their global counts. Each word or n-gram is sent once per block, regardless of frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    splitmix64,
    offsets_to_segment_ids,
    pack_varints,
    run_offsets,
    unpack_varints,
)
from tallyhouse.llm.tasks import (
    BATCH_BYTES,
    Columns,
    group_offsets,
    map_groups,
    map_partitions,
    build_schema,
    get_shuffle_partitions,
    text_chunk_slices,
    whole_text,
)
from tallyhouse.llm.words import extend_hashes, split_tokens
from tallyhouse.scratch import release_staged, stage

# Token ids start at 1, so n-grams of different lengths never share a key. _BOUNDARY marks each text's start and end.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_MODELS = ("target", "background")
_KEYS_PER_SHARD = 1 << 20
_KEY_MASK = (1 << 63) - 1


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    parts = [
        (t.hashes(), np.diff(t.bounds))
        for t in (split_tokens(texts[part]) for part in text_chunk_slices(texts))
    ]
    hashes, lengths = map(np.concatenate, zip(*parts))
    return hashes.view(np.int64), lengths


def _shard_count(df: DataFrame, num_keys: int) -> int:
    return max(math.ceil(num_keys / _KEYS_PER_SHARD), 2 * get_shuffle_partitions(df))


def _sort_by_shard(
    hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort ``hashes`` by shard, and the sorted shard ids."""
    shard_ids = (splitmix64(hashes.view(np.uint64)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    sort_order = np.argsort(shard_ids, kind="stable")
    return sort_order, shard_ids[sort_order]


def _encode_blocks(df: DataFrame) -> DataFrame:
    """Dictionary-encode documents into one row per ``block`` of about 4 MB of text.

    Each row holds arrays of its documents' columns and ``tokens``. A token is either 0 for end of text or a
    1-based index into the block's ``words``. These are hashes sorted by descending frequency, and ``uses``
    holds their counts in the target. Each row also has token and text counts for each model.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (
            batch[part]
            for batch in batches
            for part in text_chunk_slices(batch["text"], 2 * BATCH_BYTES)
        ):
            hashes, lengths = _hash_words(block["text"])
            codes, words = pd.factorize(hashes)
            frequency_order = np.argsort(-np.bincount(codes), kind="stable")
            local_ids = np.empty(len(words), np.int64)
            local_ids[frequency_order] = np.arange(1, len(words) + 1)
            model_masks = {
                model: block[model].to_numpy(zero_copy_only=False) for model in _MODELS
            }
            target_counts = np.bincount(
                codes[np.repeat(model_masks["target"], lengths)], None, len(words)
            )
            columns = {name: block[name] for name in ("id", *_MODELS)}
            columns["tokens"] = pack_varints(
                np.insert(local_ids[codes], np.cumsum(lengths), 0),
                lengths_to_offsets(lengths + 1),
            )
            columns |= {
                "words": pa.array(words[frequency_order]),
                "uses": pa.array(target_counts[frequency_order]),
            }
            encoded = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
            for model, mask in model_masks.items():
                encoded |= {
                    f"{model}_tokens": [(lengths + 1)[mask].sum()],
                    f"{model}_texts": [mask.sum()],
                }
            yield encoded

    as_arrays = df.select(
        *(
            F.array(F.when(F.lit(True), F.col(name))).alias(name)
            for name in ("id", *_MODELS)
        )
    )
    count_fields = ", ".join(
        f"{model}_tokens bigint, {model}_texts bigint" for model in _MODELS
    )
    extra_fields = (
        f"tokens array<binary>, words array<bigint>, uses array<bigint>, {count_fields}"
    )
    blocks = map_partitions(
        df, encode, build_schema(as_arrays, as_arrays.columns, extra_fields)
    )
    # Materialize so that block ids stay consistent between requests and responses, even if an executor is lost.
    return stage(blocks.withColumn("block", F.monotonically_increasing_id()))


def _lookup_word_ids(blocks: DataFrame, min_count: int, num_shards: int) -> DataFrame:
    """Look up the ids of the words that occur at least ``min_count`` times in the target.

    Returns one row per block and shard with the words' block-local indices (``places``), their global
    ``word_ids`` and the shard's vocabulary size (``known``). Ids are interleaved across shards, most frequent
    words first, so the shards need no coordination and the ids stay small.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                words, target_counts = (
                    batch[name][row].values.to_numpy() for name in ("words", "uses")
                )
                if len(words):
                    sort_order, shard_ids = _sort_by_shard(words, num_shards)
                    offsets = run_offsets(shard_ids)
                    yield {
                        "block": [block_id] * (len(offsets) - 1),
                        "shard": shard_ids[offsets[:-1]],
                        "places": pack_varints(sort_order + 1, offsets),
                        "words": to_list_array(words[sort_order], offsets),
                        "uses": pack_varints(target_counts[sort_order], offsets),
                    }

    def assign_word_ids(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start, stop in pairwise(group_offsets(batch, ["shard"])):
            messages = batch[start:stop]
            codes, _ = pd.factorize(messages["words"].flatten().to_numpy())
            target_counts, offsets = unpack_varints(messages["uses"])
            totals = np.bincount(codes, target_counts)
            in_vocab = totals >= max(min_count, 1)
            ranks = np.empty(len(totals), np.int64)
            ranks[np.argsort(-totals, kind="stable")] = np.arange(len(totals))
            in_vocab_indices = np.flatnonzero(in_vocab[codes])
            word_ids = (
                _FIRST_WORD
                + ranks[codes[in_vocab_indices]] * num_shards
                + messages["shard"][0].as_py()
            )
            offsets = np.searchsorted(in_vocab_indices, offsets)
            yield {name: messages[name] for name in ("block", "shard")} | {
                "places": pack_varints(
                    unpack_varints(messages["places"])[0][in_vocab_indices], offsets
                ),
                "word_ids": pack_varints(word_ids, offsets),
                "known": np.full(len(messages), in_vocab.sum()),
            }

    message_schema = "block bigint, shard bigint, places binary"
    requests = map_partitions(
        blocks.select("block", "words", "uses"),
        build_requests,
        f"{message_schema}, words array<bigint>, uses binary",
    )
    return stage(
        map_groups(
            requests,
            ["shard"],
            assign_word_ids,
            f"{message_schema}, word_ids binary, known bigint",
        )
    )


def _with_word_ids(blocks: DataFrame, vocab_lookups: DataFrame) -> DataFrame:
    """Return each block's documents and tokens, with ``word_ids`` mapping block-local indices to global ids."""
    block_columns = ["block", "id", *_MODELS, "tokens"]

    def merge_word_ids(batch: pa.RecordBatch) -> Iterator[Columns]:
        # The block's data row has a null shard, so it sorts first.
        for start, stop in pairwise(group_offsets(batch, ["block"])):
            local_ids, global_ids = (
                unpack_varints(batch[name][start + 1 : stop])[0]
                for name in ("places", "word_ids")
            )
            id_map = np.full(batch["distinct_words"][start].as_py() + 1, _UNKNOWN)
            id_map[0], id_map[local_ids] = _BOUNDARY, global_ids
            columns = {name: batch[name][start : start + 1] for name in block_columns}
            yield columns | {
                "word_ids": pack_varints(id_map, np.array([0, len(id_map)]))
            }

    block_rows = blocks.select(*block_columns, F.size("words").alias("distinct_words"))
    combined = block_rows.unionByName(
        vocab_lookups.drop("known"), allowMissingColumns=True
    )
    return stage(
        map_groups(
            combined,
            ["block"],
            merge_word_ids,
            build_schema(blocks, block_columns, "word_ids binary"),
            ["shard"],
        )
    )


class _Block:
    """The token ids of a block's documents, with masks marking the documents each model is trained on."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        local_ids, self.bounds = unpack_varints(batch["tokens"][row].values)
        self.tokens = unpack_varints(batch["word_ids"][row : row + 1])[0][local_ids]
        self.owners = offsets_to_segment_ids(self.bounds)
        self.is_counted = [
            batch[model][row].values.to_numpy(zero_copy_only=False) for model in _MODELS
        ]

    def previous(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def own_counts(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return, for each token, how often its n-gram occurs in the same document."""
        codes, _ = pd.factorize(self.owners << 32 | ngram_ids)
        return np.bincount(codes)[codes]


def _refine_group_codes(codes: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Return dense zero-based codes for the distinct (``codes``, ``column``) pairs, ordered by ``codes``."""
    return np.unique(codes << 32 | pd.factorize(column)[0], return_inverse=True)[1]


@dataclass(frozen=True)
class _ModelParams:
    """Parameters sent to every task: token and text counts per model, vocabulary size and model settings.

    An n-gram key encodes its token ids as digits in base ``radix``. Digits that do not fit in 63 bits
    go into overflow columns, so neither the vocabulary size nor the n-gram order is limited.
    """

    sizes: tuple[int, ...]
    texts: tuple[int, ...]
    known_words: int
    radix: int
    order: int
    prior: float
    shards: int

    def _ngrams(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's distinct n-gram keys, their shard ids, and each token's key index per n-gram length.

        The keys are sorted by shard and returned as one array per key column.
        """
        digits_per_column = max(
            count for count in range(1, self.order + 1) if self.radix**count <= 1 << 63
        )
        keys = np.zeros(
            (math.ceil(self.order / digits_per_column), len(block.tokens)), np.int64
        )
        parts = []
        ngram_indices = []
        lagged_tokens = block.tokens
        for lag in range(self.order):
            keys[lag // digits_per_column] += lagged_tokens * self.radix ** (
                lag % digits_per_column
            )
            codes = reduce(
                _refine_group_codes, keys[1:], pd.factorize(keys[0], sort=True)[0]
            )
            distinct_keys = np.empty((len(keys), codes.max() + 1), np.int64)
            distinct_keys[:, codes] = keys
            ngram_indices.append(codes + sum(part.shape[1] for part in parts))
            parts.append(distinct_keys)
            lagged_tokens = block.previous(lagged_tokens, _BOUNDARY)
        distinct_keys = np.concatenate(parts, axis=1)
        sort_order, shard_ids = _sort_by_shard(
            reduce(extend_hashes, distinct_keys.view(np.uint64)), self.shards
        )
        inverse_order = np.empty(len(shard_ids), np.int64)
        inverse_order[sort_order] = np.arange(len(shard_ids))
        return (
            distinct_keys[:, sort_order],
            shard_ids,
            inverse_order[np.stack(ngram_indices)],
        )

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield one n-gram count request per block and shard.

        Each holds the delta-encoded sorted keys (``gaps``), their overflow columns (``further``) and local counts.
        """
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                block = _Block(batch, row)
                key_columns, shard_ids, ngram_indices = self._ngrams(block)
                keys = key_columns[0]
                overflow_columns = key_columns[1:]
                offsets = run_offsets(shard_ids)
                deltas = np.diff(keys, prepend=0)
                deltas[offsets[:-1]] = keys[offsets[:-1]]
                message = {
                    "block": [block_id] * (len(offsets) - 1),
                    "shard": shard_ids[offsets[:-1]],
                }
                for model, doc_mask in zip(_MODELS, block.is_counted):
                    counts = np.bincount(
                        ngram_indices.compress(doc_mask[block.owners], axis=1).ravel(),
                        None,
                        len(keys),
                    )
                    message[f"{model}_counts"] = pack_varints(counts, offsets)
                message["further"] = pack_varints(
                    overflow_columns.T.ravel(), offsets * len(overflow_columns)
                )
                # Once the first key column is full, its values restart at each n-gram length.
                # The mask wraps the resulting negative delta modulo 2**63.
                yield message | {"gaps": pack_varints(deltas & _KEY_MASK, offsets)}

    def losses(self, block: _Block, responses: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield each model's per-token loss in bits, excluding the counts from the token's own document."""
        _, _, ngram_indices = self._ngrams(block)
        in_doc_counts = [block.own_counts(index) for index in ngram_indices]
        vocab_size = self.known_words + _FIRST_WORD - 1
        for model, doc_mask, num_tokens, num_texts in zip(
            _MODELS, block.is_counted, self.sizes, self.texts
        ):
            scale = self.sizes[0] / max(num_tokens, 1)
            token_mask = doc_mask[block.owners]
            totals, _ = unpack_varints(responses[f"{model}_counts"])
            other_tokens = num_tokens - doc_mask * np.diff(block.bounds)
            other_texts = num_texts - doc_mask
            counts = scale * (totals[ngram_indices[0]] - token_mask * in_doc_counts[0])
            probabilities = (counts + 1) / (scale * other_tokens + vocab_size)[
                block.owners
            ]
            for index, in_doc_count in zip(ngram_indices[1:], in_doc_counts[1:]):
                context_counts = block.previous(counts, scale * other_texts)
                counts = scale * (totals[index] - token_mask * in_doc_count)
                probabilities = (counts + self.prior * probabilities) / (
                    context_counts + self.prior
                )
            yield -np.log2(probabilities)


def _aggregate_shard_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Replace the per-block counts in each shard's messages with their totals across all blocks."""
    for start, stop in pairwise(group_offsets(batch, ["shard"])):
        messages = batch[start:stop]
        deltas, offsets = unpack_varints(messages["gaps"])
        prefix_sums = np.cumsum(deltas)
        keys = (
            prefix_sums
            - np.repeat((prefix_sums - deltas)[offsets[:-1]], np.diff(offsets))
        ) & _KEY_MASK
        codes = reduce(
            _refine_group_codes,
            unpack_varints(messages["further"])[0].reshape(len(keys), -1).T,
            pd.factorize(keys)[0],
        )
        responses = {name: messages[name] for name in ("block", "shard")}
        for name in (f"{model}_counts" for model in _MODELS):
            totals = np.bincount(codes, unpack_varints(messages[name])[0]).astype(
                np.int64
            )
            responses[name] = pack_varints(totals[codes], offsets)
        yield responses


def _sum_columns(df: DataFrame, *columns: Column | str) -> tuple[int, ...]:
    return tuple(df.agg(*(F.zeroifnull(F.sum(column)) for column in columns)).first())


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    in_background: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: int = 2,
    prior: float = 1000.0,
    min_word_count: int = 2,
    per_token: bool = False,
) -> DataFrame:
    """Score each row by its cross-entropy under the target model minus that under the background model.

    ``in_target`` and ``in_background`` select each model's training rows; the background defaults to all rows.
    To use a separate target corpus, union it with ``docs``. Tokens are words and single punctuation marks, with
    A-Z lowercased. The vocabulary contains every token that occurs at least ``min_word_count`` times in the
    target; both models map all others to a single unknown token. Scoring is leave-one-out: a row's own counts
    are excluded, so being in the target does not bias its score.

    Returns one row per input row: its id, ``n_tokens`` including the end-of-text token, the mean
    ``target_loss`` and ``background_loss`` in bits, and their ``difference``, which is lower for texts closer
    to the target. ``per_token`` adds a ``token_differences`` array. Other columns are ignored.

    A null text is treated as empty and scored on its end-of-text token alone. A null condition is treated as
    false. Duplicate rows and rows with a null id are scored like any other. If the target is empty, all
    differences are 0. Empty input produces empty output.
    """
    if order < 2:
        raise ValueError("The order must be at least 2.")
    conditions = (in_target, F.lit(True) if in_background is None else in_background)
    flags = [
        F.coalesce(condition, F.lit(False)).alias(model)
        for model, condition in zip(_MODELS, conditions)
    ]
    flagged_docs = docs.select(
        F.col(id_column).alias("id"), whole_text(text_column).alias("text"), *flags
    )

    encoded = _encode_blocks(flagged_docs)
    token_counts, text_counts = (
        _sum_columns(encoded, *(f"{model}_{unit}" for model in _MODELS))
        for unit in ("tokens", "texts")
    )
    block_bytes = F.aggregate(
        "tokens",
        F.lit(0).cast("bigint"),
        lambda acc, doc_tokens: acc + F.octet_length(doc_tokens),
    )
    num_block_words, packed_bytes = _sum_columns(encoded, F.size("words"), block_bytes)
    num_word_shards = _shard_count(docs, num_block_words)
    vocab_lookups = _lookup_word_ids(encoded, min_word_count, num_word_shards)
    shard_sizes = vocab_lookups.select("shard", "known").distinct()
    num_known_words, max_shard_size = shard_sizes.agg(
        F.zeroifnull(F.sum("known")), F.zeroifnull(F.max("known"))
    ).first()
    blocks = _with_word_ids(encoded, vocab_lookups)
    release_staged(encoded, vocab_lookups)
    num_ngram_shards = _shard_count(docs, num_block_words + packed_bytes * (order - 1))
    params = _ModelParams(
        token_counts,
        text_counts,
        num_known_words,
        _FIRST_WORD + max_shard_size * num_word_shards,
        order,
        prior,
        num_ngram_shards,
    )

    def score_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
        # The block's data row has a null shard, so it sorts first. Its responses follow in the order of its keys.
        for start, stop in pairwise(group_offsets(batch, ["block"])):
            block = _Block(batch, start)
            losses, lengths = list(
                params.losses(block, batch[start + 1 : stop])
            ), np.diff(block.bounds)
            target_loss, background_loss = (
                np.add.reduceat(loss, block.bounds[:-1]) / lengths for loss in losses
            )
            scores = {
                "target_loss": target_loss,
                "background_loss": background_loss,
                "difference": target_loss - background_loss,
            }
            if per_token:
                scores["token_differences"] = to_list_array(
                    losses[0] - losses[1], block.bounds
                )
            yield {"id": batch["id"][start].values, "n_tokens": lengths} | scores

    message_schema = (
        "block bigint, shard bigint, target_counts binary, background_counts binary"
    )
    requests = map_partitions(
        blocks, params.ask, f"{message_schema}, gaps binary, further binary"
    )
    responses = map_groups(requests, ["shard"], _aggregate_shard_counts, message_schema)
    score_fields = (
        "n_tokens bigint, target_loss double, background_loss double, difference double"
    )
    schema = build_schema(
        flagged_docs,
        ["id"],
        (
            f"{score_fields}, token_differences array<double>"
            if per_token
            else score_fields
        ),
    )
    scored = map_groups(
        blocks.unionByName(responses, allowMissingColumns=True),
        ["block"],
        score_blocks,
        schema,
        ["shard"],
    )
    return scored.withColumnRenamed("id", id_column)
