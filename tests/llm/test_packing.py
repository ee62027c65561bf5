"""Tests that sequence packing preserves all token IDs, respects all three limits and follows the dot-product heuristic."""

import zlib
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import packing
from tallyhouse.llm.jobs import PACKING_TOKENIZER, document_packing
from tallyhouse.llm.packing import (
    SequenceLimits,
    build_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_by_dot_product,
)
from tallyhouse.llm.sources import DOCUMENTS, resolve_tokenizer_path
from tallyhouse.llm.token_ids import pack_ids, unpack_ids
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import assert_rows_equal, make_df


@cache
def encoder(name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150)
@example(["J\u030c H\u1dc0\u0331 IT'S a<\u0338 B=\u0338"])
@given(
    st.lists(
        st.text("aJTstre'.,!<1 \néÉΣİ\x1c\x85\u0308\u030c\u0338") | st.text(),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(texts):
    encode = packing._get_cached_encoder(
        resolve_tokenizer_path(PACKING_TOKENIZER).read_text(encoding="utf-8")
    )
    assert list(map(unpack_ids, encode(pa.array(texts)))) == list(
        map(encoder(PACKING_TOKENIZER), texts)
    )


def test_placement_follows_dot_product_heuristic():
    rng = np.random.default_rng(0)
    limits = SequenceLimits(tokens=1000, segments=5, loss_tokens=401)
    lengths = rng.integers(1, 600, size=120)
    loss_tokens = np.minimum(rng.integers(0, lengths + 1), 401)
    capacity = np.array([1000, 5, 401])
    demands = np.column_stack((lengths, [1] * 120, loss_tokens))
    weights = (demands / capacity).mean(axis=0)
    pending = list(range(120))
    expected = {}
    for sequence_id in range(120):
        remaining = capacity
        while candidates := [
            piece for piece in pending if (demands[piece] <= remaining).all()
        ]:
            best = max(
                candidates,
                key=lambda piece: (
                    weights * demands[piece] * remaining / capacity**2
                ).sum(),
            )
            expected[best], remaining = (
                sequence_id,
                1000 - remaining[0],
            ), remaining - demands[best]
            pending.remove(best)
    assert (
        dict(enumerate(zip(*pack_by_dot_product(lengths, loss_tokens, limits))))
        == expected
    )
    with pytest.raises(ValueError, match="exceeds"):
        pack_by_dot_product(lengths, loss_tokens, SequenceLimits(tokens=100))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_instruction_data_round_trips_within_all_limits(spark, name):
    # The prompts and responses are synthetic.
    rng = Random(1)
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=40)
    encode = encoder(name)
    rows = [
        (
            doc_id,
            generate_text(rng, rng.choice([0, 2, 9, 60])),
            generate_text(rng, doc_id % 25),
        )
        for doc_id in range(80)
    ]
    rows += [(80, None, None), (81, "It's é ́ ΟΔΟΣ", "<|endoftext|>  12\r\n\x1c🙂")]
    examples_df = make_df(spark, "doc_id bigint, question string, text string", rows)
    pieces_df = tokenize_and_split(
        examples_df, resolve_tokenizer_path(name), 2, limits, prompt_column="question"
    )
    tokens_by_doc = {}
    for sequence in build_sequences(
        pack_pieces(pieces_df, limits, pool_size=50)
    ).collect():
        ids, segments = unpack_ids(sequence.ids), sequence.segments
        assert (
            len(ids) <= 96
            and len(segments) <= 3
            and sum(segment.loss_tokens for segment in segments) <= 40
        )
        assert len(ids) == sum(segment.length for segment in segments)
        for segment in segments:
            for i in range(segment.length):
                token = (
                    ids[segment.offset + i],
                    i >= segment.length - segment.loss_tokens,
                )
                tokens_by_doc.setdefault(segment.doc_id, []).append(
                    (segment.start + i, token)
                )
    for doc_id, prompt, text in rows:
        expected_tokens = [(token_id, False) for token_id in encode(prompt)] + [
            (token_id, True) for token_id in [*encode(text), 2]
        ]
        assert sorted(tokens_by_doc[doc_id]) == list(enumerate(expected_tokens))


def test_job_packs_all_tokens_with_little_padding(spark, sample_dir):
    encode = encoder(PACKING_TOKENIZER)
    placements = document_packing(spark, sample_dir).toPandas()
    ids_by_doc = {
        row.doc_id: [*encode(row.text), 2]
        for row in DOCUMENTS.read(spark, sample_dir).collect()
    }
    assert placements.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in placements.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        )
    ordered = placements.sort_values("offset")
    assert (
        ordered.groupby("sequence_id").length.cumsum()
        == ordered.offset + ordered.length
    ).all()
    sequence_lengths = placements.groupby("sequence_id").length.sum()
    assert (
        sequence_lengths.max() <= 4096
        and len(sequence_lengths) <= sequence_lengths.sum() / 4096 + 2
    )


def test_handles_edge_case_rows(spark):
    def make_pieces_df(rows):
        return tokenize_and_split(
            make_corpus_df(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), 2
        )

    encode = encoder(PACKING_TOKENIZER)
    placements = pack_pieces(make_pieces_df(EDGE_CASE_ROWS)).collect()
    assert sum(piece.length for piece in placements) == sum(
        len(encode(text)) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert [piece.ids for piece in placements if piece.doc_id in (1, 2, 3)] == [
        pack_ids([2])
    ] * 3
    assert pack_pieces(make_pieces_df([])).isEmpty()
    sizes_df = make_df(
        spark,
        "length int, loss_tokens int, offset string, row string",
        [(None, None, "x", "a"), (5, 1)],
    )
    assert_rows_equal(
        pack_pieces(sizes_df), [(None, None, "a", 0, 5), (5, 1, None, 0, 0)]
    )
