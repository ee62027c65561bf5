"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

The index has two levels. The top-level tree (the *crown*) is built from a bounded sample of pivots, and
every vector is assigned to the cell of its nearest pivot. The cells, in tree order, are partitioned into
equal-sized blocks, each with its own tree. Traversing the top-level tree, expanded by the measured cell
radii, yields the candidate block pairs. Spark co-locates each pair, and a task traverses its two trees.

The sample affects only how much is pruned, never the result. Pruning relies on structure in the data:
for vectors spread uniformly over many dimensions no exact bound applies, and the cost approaches
quadratic in the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import lengths_to_offsets, chunk_slices
from tallyhouse.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    find_candidate_node_pairs,
    normalize_vectors,
)
from tallyhouse.llm.groups import (
    UnionFind,
    match_summary_schema,
    assign_clusters,
    canonicalize_pairs,
    pairs_schema,
)
from tallyhouse.llm.tasks import (
    Columns,
    bounded_sample,
    group_offsets,
    map_groups,
    map_partitions,
    build_schema,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import stage

_NODE_COLUMNS = ["id", "node", "copies", "vector"]
_ROUTED_AT_ONCE, _PAIRS_AT_ONCE = 1024, 8192


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return normalize_vectors(vectors.flatten().to_numpy().reshape(len(vectors), -1))


def _assign_cells(nodes: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_nearest_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTED_AT_ONCE):
                chunk = batch[start : start + _ROUTED_AT_ONCE]
                cosines = _to_unit_vectors(chunk["vector"]) @ pivots.T
                nearest = {
                    "cell": cosines.argmax(axis=1),
                    "distance": cosine_to_distance(cosines.max(axis=1)),
                }
                yield {name: chunk[name] for name in _NODE_COLUMNS} | nearest

    return map_partitions(
        nodes,
        assign_nearest_pivot,
        build_schema(nodes, _NODE_COLUMNS, "cell bigint, distance double"),
    )


def _partition_into_blocks(
    nodes: DataFrame, min_cosine: float, block_size: int, crown_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their ``block``, and the (``low``, ``high``) block pairs that cannot be pruned."""
    spark = nodes.sparkSession
    pivots = _to_unit_vectors(
        bounded_sample(nodes, crown_size, "node")
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    assigned = stage(_assign_cells(nodes, pivots))
    counts = np.zeros(len(pivots), np.int64)
    radii = np.zeros(len(pivots))
    for cell, count, radius in (
        assigned.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius

    top_tree = CoverTree.build(pivots).widened(radii + DISTANCE_TOLERANCE)
    offsets = lengths_to_offsets(counts[top_tree.order])
    block_size = int(np.ceil(offsets[-1] / np.ceil(offsets[-1] / block_size)))
    cells = spark.createDataFrame(
        pa.table(
            {"cell": top_tree.order, "first": offsets[:-1], "count": np.diff(offsets)}
        )
    )
    position = F.col("first") + F.pmod("node", F.greatest("count", F.lit(1)))
    blocked_nodes = assigned.join(F.broadcast(cells), "cell").withColumn(
        "block", F.floor(position / block_size)
    )

    a, b = map(
        np.concatenate,
        zip(*find_candidate_node_pairs(top_tree, pivots, top_tree, pivots, min_cosine)),
    )
    start = offsets[top_tree.start]
    stop = offsets[top_tree.start + top_tree.size]
    spans, span_ids = np.unique(
        np.column_stack((start, stop - 1)) // block_size, axis=0, return_inverse=True
    )
    both_nonempty = (stop > start)[a] & (stop > start)[b]
    a, b = np.divmod(
        np.unique((span_ids[a] * len(spans) + span_ids[b])[both_nonempty]), len(spans)
    )
    block_pairs = (
        spark.createDataFrame(
            pa.table(
                [*spans[a].T, *spans[b].T], ["a_first", "a_last", "b_first", "b_last"]
            )
        )
        .withColumn("a", F.explode(F.sequence("a_first", "a_last")))
        .withColumn("b", F.explode(F.sequence("b_first", "b_last")))
        .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    )
    return blocked_nodes.select("block", *_NODE_COLUMNS), block_pairs.distinct()


def _build_block_trees(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield one row per block, with its nodes and tree serialised so that Spark shuffles them without decoding."""
    for start, stop in pairwise(group_offsets(batch, ["block"])):
        nodes = batch[start:stop].select(_NODE_COLUMNS)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, nodes.schema) as writer:
            writer.write_batch(nodes)
        tree = CoverTree.build(_to_unit_vectors(nodes["vector"]))
        yield {
            "block": [batch["block"][start]],
            "nodes": [sink.getvalue().to_pybytes()],
            "tree": [tree.to_bytes()],
        }


class _Block:
    """One side of a block pair. ``linked`` counts, per tree node, the rows that match all of that node's points."""

    def __init__(self, row: dict):
        self.nodes = pa.ipc.open_stream(row["nodes"]).read_next_batch()
        self.tree, self.points = CoverTree.from_bytes(row["tree"]), _to_unit_vectors(
            self.nodes["vector"]
        )
        self.copies = self.nodes["copies"].to_numpy()
        row_offsets = lengths_to_offsets(self.copies[self.tree.order])
        self.rows_within = (
            row_offsets[self.tree.start + self.tree.size] - row_offsets[self.tree.start]
        )
        self.linked = np.zeros(len(self.tree.start), np.int64)

    def hand_down(
        self, union_find: UnionFind, match_counts: np.ndarray, offset: int
    ) -> None:
        """Propagate matches from tree nodes to their points.

        This block's points are indexed from ``offset`` in ``union_find`` and ``match_counts``.
        """
        tree = self.tree
        matched = np.flatnonzero(self.linked)
        points = offset + tree.members(matched)
        np.add.at(
            match_counts, points, np.repeat(self.linked[matched], tree.size[matched])
        )
        union_find.link(
            points, offset + np.repeat(tree.centres(matched), tree.size[matched])
        )


def _count_matches(batch: pa.RecordBatch, min_cosine: float) -> Iterator[Columns]:
    for start, stop in pairwise(group_offsets(batch, ["low", "high"])):
        blocks = [_Block(row) for row in batch[start:stop].to_pylist()]
        left, right = blocks[0], blocks[-1]
        nodes = pa.concat_batches(
            [block.nodes.select(["id", "node"]) for block in blocks]
        )
        union_find = UnionFind(len(nodes))
        match_counts = np.zeros(len(nodes), np.int64)
        offset = len(nodes) - len(right.nodes)
        for a, b in find_candidate_node_pairs(
            left.tree, left.points, right.tree, right.points, min_cosine
        ):
            union_find.link(left.tree.centres(a), offset + right.tree.centres(b))
            np.add.at(left.linked, a, right.rows_within[b])
            if right is not left:
                np.add.at(right.linked, b, left.rows_within[a])
        left.hand_down(union_find, match_counts, 0)
        if right is left:
            # A self-join finds each pair in both directions, and also matches each point with itself.
            match_counts -= left.copies
        else:
            right.hand_down(union_find, match_counts, offset)
        matched = np.flatnonzero(match_counts)
        ids = nodes["id"]
        summary = {
            "root": ids.take(union_find.roots[matched]),
            "linked": match_counts[matched],
        }
        yield {"id": ids.take(matched), "node": nodes["node"].take(matched)} | summary


def _emit_pairs(batch: pa.RecordBatch, min_cosine: float) -> Iterator[Columns]:
    for start, stop in pairwise(group_offsets(batch, ["low", "high"])):
        blocks = [_Block(row) for row in batch[start:stop].to_pylist()]
        left, right = blocks[0], blocks[-1]
        for left_nodes, right_nodes in find_candidate_node_pairs(
            left.tree, left.points, right.tree, right.points, min_cosine
        ):
            left_points = left.tree.members(left_nodes)
            right_nodes = np.repeat(right_nodes, left.tree.size[left_nodes])
            for chunk in chunk_slices(
                lengths_to_offsets(right.tree.size[right_nodes]), _PAIRS_AT_ONCE
            ):
                a = np.repeat(left_points[chunk], right.tree.size[right_nodes[chunk]])
                b = right.tree.members(right_nodes[chunk])
                if right is left:
                    a, b = a[a < b], b[a < b]
                cosines = np.vecdot(left.points[a], right.points[b])
                yield {
                    "a": left.nodes["id"].take(a),
                    "b": right.nodes["id"].take(b),
                    "similarity": cosines,
                }


def _build_block_pair_trees(
    nodes: DataFrame, min_cosine: float, block_size: int, crown_size: int
) -> DataFrame:
    """Build each block's tree and replicate it for every candidate block pair that includes the block."""
    blocked_nodes, block_pairs = _partition_into_blocks(
        nodes, min_cosine, block_size, crown_size
    )
    trees = map_groups(
        blocked_nodes,
        ["block"],
        _build_block_trees,
        "block bigint, nodes binary, tree binary",
        order=["node"],
    )
    return trees.join(
        block_pairs.withColumn(
            "block", F.explode(F.array_distinct(F.array("low", "high")))
        ),
        "block",
    )


class CosineJoin:
    """Exact self-join matching rows whose cosine similarity, in double precision, is at least ``min_cosine``.

    Each task holds two blocks of about ``block_size`` distinct vectors, and only ``crown_size`` vectors are
    collected to the driver. The constructor computes the block partitioning, which ``components`` and
    ``pairs`` share.

    A vector that is null, empty or zero, has a null or non-finite component, or has a null id matches
    nothing. Vectors of different lengths never match. Identical vectors, including those in repeated rows,
    are compared once and match each other. Other columns are ignored, and empty input gives empty output.
    """

    def __init__(
        self,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        min_cosine: float = 0.95,
        block_size: int = 8192,
        crown_size: int = 1024,
    ):
        if not -1 <= min_cosine <= 1 - 1e-9:
            raise ValueError(
                "min_cosine must lie between -1 and 1 - 1e-9; nearer to 1, rounding would decide."
            )
        self._id_column = id_column
        self._min_cosine = min_cosine
        vector = F.col(vector_column)
        is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
        is_valid = (
            F.isnotnull(id_column)
            & is_finite
            & F.exists(vector, lambda component: component != 0)
        )
        members = vectors.select(
            F.col(id_column).alias("member"), F.when(is_valid, vector).alias("vector")
        )
        nodes = stage(
            members.filter(F.isnotnull("vector"))
            .groupBy("vector")
            .agg(F.min("member").alias("id"), F.count("*").alias("copies"))
            .withColumn("node", F.xxhash64("id", "vector"))
        )
        self._members = lookup_join(members, nodes, ["vector"], "left")
        self._trees_by_length = [
            _build_block_pair_trees(
                nodes.filter(F.size("vector") == length),
                min_cosine,
                block_size,
                crown_size,
            )
            for length, _ in nodes.groupBy(F.size("vector"))
            .count()
            .filter(F.col("count") > 1)
            .collect()
        ]

    def _traverse(
        self, compare_fn: Callable[..., Iterator[Columns]], schema: StructType
    ) -> DataFrame:
        compare_fn = partial(compare_fn, min_cosine=self._min_cosine)
        results = [
            map_groups(trees, ["low", "high"], compare_fn, schema, ["block"])
            for trees in self._trees_by_length
        ]
        return (
            reduce(DataFrame.union, results)
            if results
            else self._members.sparkSession.createDataFrame([], schema)
        )

    def components(self) -> DataFrame:
        """Return each input row's id, match count ``n_links``, ``component_id`` (its minimum id) and ``kept`` flag."""
        match_summaries = self._traverse(
            _count_matches, match_summary_schema(self._members)
        )
        return assign_clusters(self._members, match_summaries).toDF(
            self._id_column, "n_links", "component_id", "kept"
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct vectors: their minimum ids ``a`` < ``b`` and cosine ``similarity``."""
        return canonicalize_pairs(
            self._traverse(_emit_pairs, pairs_schema(self._members))
        )
