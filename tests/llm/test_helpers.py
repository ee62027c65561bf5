"""Tests for the array, token and task helpers against plain Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets, pack_varints, unpack_varints
from tallyhouse.llm.groups import UnionFind
from tallyhouse.llm.tasks import bounded_sample, group_offsets, map_groups
from tallyhouse.llm.token_ids import WordEncoder, unpack_ids
from tallyhouse.llm.words import split_tokens, split_words
from tests import support
from tests.llm.support import brute_force_components

property_settings = settings(deadline=None, max_examples=150)


@property_settings
@given(st.lists(st.text("abAB01 \n\t.,é🙂\x00", max_size=60), max_size=6))
def test_tokens_match_regex_and_hash_case_insensitively_without_collisions(texts):
    for tokenize, pattern in (
        (split_words, rb"\S+"),
        (split_tokens, rb"[A-Za-z0-9\x80-\xff]+|\S"),
    ):
        tokens = tokenize(pa.array(["skipped", *texts])[1:])
        expected = [
            (row, token)
            for row, text in enumerate(texts)
            for token in re.findall(pattern, text.encode())
        ]
        assert list(zip(tokens.owners, tokens.to_arrow().to_pylist())) == expected
        lowercased = [token.lower() for _, token in expected]
        assert (
            len(set(lowercased))
            == len(set(tokens.hashes()))
            == len(set(zip(lowercased, tokens.hashes())))
        )


@property_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_varints_round_trip(sequences):
    values = np.array(sum(sequences, []), np.int64)
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    unpacked, unpacked_offsets = unpack_varints(pack_varints(values, offsets))
    assert (
        unpacked.tolist() == values.tolist()
        and unpacked_offsets.tolist() == offsets.tolist()
    )


@property_settings
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), min_size=1))
def test_union_find_root_is_smallest_component_member(edges):
    union_find = UnionFind(25)
    for edge_batch in np.array_split(np.array(edges), 2):
        union_find.link(*edge_batch.T)
    expected = brute_force_components(
        [(n, n) for n in range(25)], lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert union_find.roots.tolist() == [row[2] for row in expected]


def test_word_encoder_is_correct_after_cache_eviction():
    encoder = WordEncoder(lambda words: [[int(word), 0] for word in words], capacity=8)
    for start in range(0, 40, 5):
        tokens = split_words(
            pa.array([" ".join(map(str, range(start, start + 9))), ""])
        )
        first, second = encoder.encode(tokens.to_arrow(), tokens.bounds).to_pylist()
        assert unpack_ids(first)[::2] == list(range(start, start + 9)) and second == b""


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_group_rows(batch):
        offsets = group_offsets(batch, ["key"])
        yield {"key": batch["key"].take(offsets[:-1]), "rows": np.diff(offsets)}

    df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = map_groups(df, ["key"], count_group_rows, "key bigint, rows bigint")
        support.assert_rows_equal(counts_df, [(key, 2 * key + 1) for key in range(20)])


def test_bounded_sample_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 40, "id").collect()
        for num_partitions in (1, 7)
    )
    assert len(first) == 40 and first == second
