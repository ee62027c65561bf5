"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.jobs import near_duplicate_classes
from tallyhouse.llm.minhash import (
    BayesLSHFilter,
    posterior_tail_probability,
    compute_signatures,
)
from tallyhouse.llm.sources import DOCUMENTS
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    brute_force_components,
    make_corpus_df,
    generate_text,
)
from tests.support import assert_rows_equal, settings


def shingles(text):
    words = text.lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def similarity(a, b):
    return len(a & b) / max(len(a | b), 1)


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for num_matches, num_compared in ((10, 32), (26, 32), (95, 128)):
        density = grid**num_matches * (1 - grid) ** (num_compared - num_matches)
        expected = density[grid >= 0.8].sum() / density.sum()
        assert posterior_tail_probability(
            0.8, num_matches, num_compared
        ) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("shared, expected_survivors", [(80, 1000), (35, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, expected_survivors
):
    texts = [
        " ".join(f"{pair}w{i}" for i in range(size + 4))
        for pair in range(1000)
        for size in (100, shared)
    ]
    signatures = compute_signatures(pa.array(texts), 5)
    left_indices = np.arange(0, 2000, 2)
    match_rates = (signatures[left_indices] == signatures[left_indices + 1]).mean(
        axis=1
    )
    assert match_rates.mean() == pytest.approx(shared / 100, abs=0.01)
    assert match_rates.var() == pytest.approx(
        shared / 100 * (1 - shared / 100) / 128, rel=0.2
    )
    assert (
        len(
            BayesLSHFilter(0.8, 1e-6).survivors(
                signatures, left_indices, left_indices + 1
            )[0]
        )
        == expected_survivors
    )


@pytest.mark.parametrize("threshold, chunk_size", [(0.8, 8), (0.5, 512)])
def test_large_near_duplicate_cluster_matches_brute_force(spark, threshold, chunk_size):
    rng = Random(0)
    passage, texts = generate_text(rng, 60), [generate_text(rng, 150)]
    for _ in range(120):
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        texts.append(" ".join(words))
    texts += [texts[3].upper(), texts[3].replace(" ", "\n "), *[texts[7]] * 30]
    texts += [f"{generate_text(rng, rng.randint(1, 40))} {passage}" for _ in range(40)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b",
        "a b c",
        "x " * 50,
        "x " * 9,
    ]
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in enumerate(texts)]
    distinct_docs = {
        tuple(texts[doc_id].lower().split()): (doc_id, shingle_set)
        for doc_id, shingle_set in reversed(shingle_sets)
    }
    pairs = [
        (a, b, similarity(x, y))
        for (a, x), (b, y) in combinations(sorted(distinct_docs.values()), 2)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        join = JaccardJoin(
            make_corpus_df(spark, list(enumerate(texts))),
            threshold=threshold,
            chunk_size=chunk_size,
        )
        assert_rows_equal(
            join.pairs(), [pair for pair in pairs if pair[2] >= threshold]
        )
        expected = brute_force_components(
            shingle_sets, lambda a, b: similarity(a, b) >= threshold
        )
        assert_rows_equal(join.classes(), expected)
        assert_rows_equal(
            join.duplicates(),
            [
                (doc_id, component_id, is_kept)
                for doc_id, degree, component_id, is_kept in expected
                if degree
            ],
        )


def test_duplicates_keeps_chain_connected_in_skewed_buckets(spark):
    # Each text matches only its two neighbours, but the common passage puts it in LSH buckets with many others.
    passage = generate_text(Random(1), 60)
    words = [f"w{i}" for i in range(500)]
    texts = [
        f"{passage} {' '.join(words[6 * doc_id : 6 * doc_id + 40])}"
        for doc_id in range(60)
    ]
    shingle_sets = [shingles(text) for text in texts]
    assert (
        similarity(shingle_sets[0], shingle_sets[2])
        < 0.8
        <= similarity(shingle_sets[0], shingle_sets[1])
    )
    join = JaccardJoin(make_corpus_df(spark, list(enumerate(texts))), chunk_size=2)
    assert_rows_equal(
        join.duplicates(), [(doc_id, 0, doc_id == 0) for doc_id in range(60)]
    )


def test_duplicates_skips_most_tiles_of_large_cluster(spark, monkeypatch):
    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def spy_tiles(assignments_df, nodes_df):
        tile_row_counts.append(original_tiles(assignments_df, nodes_df).count())
        return original_tiles(assignments_df, nodes_df)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    text, (_, num_bands) = (
        generate_text(Random(2), 80),
        BayesLSHFilter(0.8, 1e-6).banding,
    )
    join = JaccardJoin(
        make_corpus_df(
            spark, [(doc_id, f"{text} copy{doc_id}") for doc_id in range(1000)]
        ),
        chunk_size=20,
    )
    assert_rows_equal(
        join.duplicates(), [(doc_id, 0, doc_id == 0) for doc_id in range(1000)]
    )
    # Comparing all pairs of the 50 chunks would replicate each node 50 times per band.
    assert sum(tile_row_counts) < 3 * num_bands * 1000


def test_handles_edge_case_rows(spark):
    same_prefix_text = LONG_TEXT[:100_000] + LONG_TEXT[100_000:].replace("w", "v")
    rows = [
        *EDGE_CASE_ROWS,
        (9, f"Another start {LONG_TEXT}"),
        (10, same_prefix_text),
        (11, "a row without an id"),
    ]
    singletons = [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, None, 7, 10, 11)]
    duplicates = [
        (4, 2, 4, True),
        (4, 2, 4, True),
        (5, 2, 4, False),
        (8, 1, 8, True),
        (9, 1, 8, False),
    ]
    assert_rows_equal(
        JaccardJoin(make_corpus_df(spark, rows)).classes(), singletons + duplicates
    )
    assert JaccardJoin(make_corpus_df(spark, [])).classes().collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    shingle_sets = [
        (row.doc_id, shingles(row.text))
        for row in DOCUMENTS.read(spark, sample_dir).collect()
    ]
    expected = brute_force_components(
        shingle_sets, lambda a, b: similarity(a, b) >= 0.8
    )
    assert_rows_equal(near_duplicate_classes(spark, sample_dir), expected)
