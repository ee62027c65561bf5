"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
    merge_piece,
)
from tallyhouse.llm.jobs import BYTE_PAIR_RANKS, byte_pair_round_trip
from tallyhouse.llm.sources import DOCUMENTS, resolve_tokenizer_path
from tallyhouse.llm.token_ids import pack_ids, unpack_ids
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(scope="module")
def rank_file():
    return resolve_tokenizer_path(BYTE_PAIR_RANKS).read_bytes()


def make_tiktoken_encoder(rank_file, pattern):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    return make_tiktoken_encoder(rank_file, SPLIT_PATTERN)


@pytest.fixture(scope="module")
def codec(rank_file):
    return BytePairCodec(rank_file)


def test_merges_leftmost_pair_on_rank_tie():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert merge_piece(b"aaa", ranks, 4) == [3, 0]
    assert merge_piece(b"aaaab", ranks, 4) == [3, 0, 2]


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.text("aest 'l\n\r\t1.![@ZéÅà×÷中🙂\x00\x1c\x85\xa0　")
        | st.text(st.characters(max_codepoint=0x52F))
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert [unpack_ids(ids) for ids in encoded.to_pylist()] == [
        expected_ids(text) for text in texts
    ]
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("unit", ["a", " ", "thé", "=-"])
def test_very_long_piece_matches_tiktoken(codec, expected_ids, unit):
    assert unpack_ids(
        codec.encode(pa.array([unit * 10_001]))[0].as_py()
    ) == expected_ids(unit * 10_001)


def test_multiword_split_pattern_matches_tiktoken(rank_file):
    text = "of the \n\nand so.\n on"
    pattern = r"[^.]+|\.\s*"
    ids = BytePairCodec(rank_file, pattern).encode(pa.array([text]))[0].as_py()
    assert unpack_ids(ids) == make_tiktoken_encoder(rank_file, pattern)(text)


def test_unknown_token_id_decodes_to_null(codec):
    assert codec.decode(pa.array([pack_ids([64, 2**32 - 1]), b""])).to_pylist() == [
        None,
        b"",
    ]


def test_handles_edge_case_rows_and_empty_input(spark, expected_ids):
    ranks_path = resolve_tokenizer_path(BYTE_PAIR_RANKS)
    result_df = decode_ids(
        encode_texts(make_corpus_df(spark, EDGE_CASE_ROWS), ranks_path), ranks_path
    ).select("doc_id", "ids", "decoded")
    assert_rows_equal(
        result_df,
        [
            (doc_id, pack_ids(expected_ids(text or "")), (text or "").encode())
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert encode_texts(make_corpus_df(spark, []), ranks_path).collect() == []


def test_job_encodes_once_without_shuffle(spark, sample_dir, expected_ids):
    result_df = byte_pair_round_trip(spark, sample_dir)
    expected = []
    for row in DOCUMENTS.read(spark, sample_dir).collect():
        ids = expected_ids(row.text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_ids(ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert_rows_equal(result_df, expected)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("makeValid") == 1
    )
