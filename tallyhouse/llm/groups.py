"""Cluster matching rows into groups of duplicates and select the rows to keep.

The similarity operators compare *nodes*. A node represents all ``copies`` of one text or vector. It is
keyed by their minimum ``id`` together with a hash, ``node``, that distinguishes rows with the same id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.tasks import build_schema
from tallyhouse.operators.graph.components import edge_components
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.scratch import stage


class UnionFind:
    """Disjoint sets over ``range(size)``. Lets a task emit one root per node instead of every matching pair."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair. Afterwards ``roots`` maps every element to the minimum member of its set."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def match_summary_schema(nodes: DataFrame) -> StructType:
    """Return the schema of per-node task output: the id of its set's ``root`` and its matched row count, ``linked``."""
    return build_schema(
        nodes.withColumn("root", F.col("id")), ["id", "node", "root"], "linked bigint"
    )


def pairs_schema(nodes: DataFrame) -> StructType:
    """Return the schema of per-pair task output: the ids ``a`` and ``b``, and their ``similarity``."""
    return build_schema(
        nodes.select("id", "id").toDF("a", "b"), ["a", "b"], "similarity double"
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that the smaller id comes first."""
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "similarity"
    )


def resolve_components(match_summaries: DataFrame) -> DataFrame:
    """Return each ``id`` that matches another id, with the minimum id of its connected ``component``."""
    components = edge_components(
        match_summaries.select(F.col("id").alias("a"), F.col("root").alias("b"))
    )
    return components.select(F.col("node").alias("id"), "component")


def assign_clusters(members: DataFrame, match_summaries: DataFrame) -> DataFrame:
    """Return each ``member`` with its match count ``n_links``, ``class`` (its cluster's minimum id) and ``kept`` flag.

    ``members`` maps each row to its node, or to nulls if the row cannot be compared.
    """
    match_summaries = stage(match_summaries)
    match_counts = match_summaries.groupBy("id", "node").agg(
        F.sum("linked").alias("linked")
    )
    matched_nodes = match_counts.join(resolve_components(match_summaries), "id", "left")
    cluster_id = F.coalesce("component", "id", "member")
    return lookup_join(members, matched_nodes, ["id", "node"], "left").select(
        "member",
        (F.zeroifnull("linked") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        cluster_id.alias("class"),
        F.col("member").eqNullSafe(cluster_id).alias("kept"),
    )


def drop_flagged_duplicates(
    docs: DataFrame, duplicates: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Drop the rows of ``docs`` whose id appears in ``duplicates`` and is not flagged as ``kept``.

    Repeated rows with the same id and text are deduplicated to one. Different texts that share an id,
    or have a null id, are all retained if any of them is kept. Only kept duplicates are shuffled, provided
    the duplicate ids are few enough to broadcast.
    """
    keep_flags = stage(
        duplicates.groupBy(F.col(id_column).alias("id")).agg(
            F.max("kept").alias("kept")
        )
    )
    kept_ids = keep_flags.filter("kept")
    unique_docs = docs.join(
        broadcast_if_small(keep_flags),
        docs[id_column].eqNullSafe(keep_flags["id"]),
        "left_anti",
    )
    kept_docs = docs.join(
        broadcast_if_small(kept_ids),
        docs[id_column].eqNullSafe(kept_ids["id"]),
        "left_semi",
    )
    return unique_docs.union(kept_docs.dropDuplicates([id_column, text_column]))
