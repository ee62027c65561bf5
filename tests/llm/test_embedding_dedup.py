"""Tests for cover trees and embedding near-duplicate search against brute-force references."""

from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_candidate_node_pairs,
    normalize_vectors,
)
from tallyhouse.llm.embedding_dedup import CosineJoin, _partition_into_blocks
from tallyhouse.llm.jobs import embedding_duplicates
from tallyhouse.llm.sources import EMBEDDINGS
from tallyhouse.llm.sql import EMBEDDING_DUPLICATES
from tests.llm.support import brute_force_components, run_sql
from tests.support import assert_rows_equal, make_df

SCHEMA = "vec_id bigint, embedding array<double>, node string, vector string"


def make_clustered_embeddings(count, dimensions, seed):
    """Generate clustered vectors ranging from exact duplicates to high noise, many near the similarity threshold."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(8, dimensions))
    noise = rng.choice([0, 1e-9, 0.02, 0.2, 0.25, 3], size=(count, 1))
    return centres[rng.integers(8, size=count)] + noise * rng.normal(
        size=(count, dimensions)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = normalize_vectors(make_clustered_embeddings(400, 6, 1))
    tree = CoverTree.from_bytes(CoverTree.build(points).to_bytes())
    assert sorted(tree.order) == list(range(400))
    for node in np.flatnonzero((tree.size > 1) & (tree.radius > DISTANCE_TOLERANCE))[
        :, None
    ]:
        children = tree.children(node)
        level_radius = 2.5 / 2 ** np.floor(np.log2(2.5 / tree.radius[node]) + 1)
        centres = points[tree.centres(children)]
        assert tree.centres(children)[0] == tree.centres(node)[0]
        assert tree.members(children).tolist() == tree.members(node).tolist()
        assert (
            cosine_to_distance(points[tree.members(node)] @ centres[0]).max()
            <= tree.radius[node] + DISTANCE_TOLERANCE
        )
        assert (tree.radius[children] <= level_radius).all()
        assert (
            cosine_to_distance(centres @ centres.T)[np.triu_indices(len(centres), 1)]
            > level_radius - DISTANCE_TOLERANCE
        ).all()


@pytest.mark.parametrize(
    "dimensions, min_cosine", [(2, 0.999), (8, 0.95), (64, 0.95), (16, -0.2)]
)
def test_traversal_yields_each_similar_pair_once(dimensions, min_cosine):
    left_points, right_points = (
        normalize_vectors(make_clustered_embeddings(250, dimensions, seed))
        for seed in (2, 3)
    )
    left_tree = CoverTree.build(left_points)
    right_tree = CoverTree.build(right_points)
    pair_counts = np.zeros((250, 250), int)
    node_pairs = [
        pair
        for a, b in find_candidate_node_pairs(
            left_tree, left_points, right_tree, right_points, min_cosine
        )
        for pair in zip(a, b)
    ]
    for a, b in node_pairs:
        pair_counts[np.ix_(left_tree.members([a]), right_tree.members([b]))] += 1
    assert (pair_counts == (left_points @ right_points.T >= min_cosine)).all()
    assert len(node_pairs) < pair_counts.sum()


def test_multi_block_join_matches_brute_force(spark):
    vectors = make_clustered_embeddings(500, 12, 4)
    embeddings_df = make_df(
        spark,
        SCHEMA,
        [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)],
    )
    expected = brute_force_components(
        list(enumerate(normalize_vectors(vectors))), lambda a, b: a @ b >= 0.95
    )
    join = CosineJoin(embeddings_df, block_size=40, crown_size=25)
    assert_rows_equal(join.components(), expected)
    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    distinct_ids = np.unique(vectors, True, axis=0)[1]
    expected_pairs = [
        (a, b, cosines[a, b])
        for a, b in combinations(sorted(distinct_ids), 2)
        if cosines[a, b] >= 0.95
    ]
    assert_rows_equal(join.pairs(), expected_pairs)


def test_partitioning_prunes_distant_block_pairs(spark):
    angles = np.linspace(0, 6.28, 2000)
    rows = [
        (vec_id, vec_id, 1, [np.cos(angle), np.sin(angle)])
        for vec_id, angle in enumerate(angles)
    ]
    nodes_df = make_df(
        spark, "id bigint, node bigint, copies bigint, vector array<double>", rows
    )
    blocked_df, block_pairs_df = _partition_into_blocks(
        nodes_df, 0.999, block_size=50, crown_size=200
    )
    assert blocked_df.groupBy("block").count().agg({"count": "max"}).first()[0] <= 75
    assert block_pairs_df.count() < 40 * 41 / 2 / 4


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [1e300, 2e300]),
        (12, [1e-300, 2e-300]),
    ]
    rows += [
        (13, [1.0, 2.0, 0.0]),
        (14, [2.0, 4.0, 0.1]),
        (15, [-1.0, -2.0]),
        (16, [5.0]),
        (None, [1.0, 2.0]),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(6), 15, 16, None)]
    duplicates = [(10, 3, 10, True)] * 2 + [
        (11, 3, 10, False),
        (12, 3, 10, False),
        (13, 1, 13, True),
        (14, 1, 13, False),
    ]
    assert_rows_equal(
        CosineJoin(make_df(spark, SCHEMA, rows)).components(), singletons + duplicates
    )
    assert CosineJoin(make_df(spark, SCHEMA, [])).components().isEmpty()


def test_job_matches_reference_sql(spark, tmp_path):
    rows = [
        (vec_id, vector.tolist(), vec_id % 3)
        for vec_id, vector in enumerate(make_clustered_embeddings(200, 64, 5))
    ]
    path = EMBEDDINGS.path(str(tmp_path))
    make_df(
        spark, EMBEDDINGS.schema, [*rows, (200, None, None), (201, [0.0] * 64, 1)]
    ).write.parquet(path)
    expected = run_sql(EMBEDDING_DUPLICATES, embeddings=f"{path}/*.parquet")
    assert_rows_equal(embedding_duplicates(spark, str(tmp_path)), expected)
