"""Connected components by randomised contraction.

Each iteration merges every node into the node with the smallest hash among itself and its neighbours.
This removes a constant fraction of the nodes, so even a long chain takes a logarithmic number of iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import stage

# With a fixed hash seed, a star graph of any size contracts in two passes. Reseeding every pass would only halve it.
_PASSES_PER_HASH = 3


def _distinct_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*sorted_endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative (``leader``). The result is deterministic, so it is safe to recompute."""
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(end, F.lit(seed)).alias("rank"), F.col(end).alias("id"))
            for end in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.id", "offer.rank").alias("leader")
    )


def _map_to_representatives(
    rows: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    lookup = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("_followed")
    )
    joined = lookup_join(rows, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_followed", column)).drop("_followed")


def _label_nodes(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with a ``leader`` that uniquely identifies its component."""
    mappings = []
    remaining_edges = stage(_distinct_edges(edges))
    while not remaining_edges.isEmpty():
        mapping = _choose_representatives(
            remaining_edges, seed=len(mappings) // _PASSES_PER_HASH
        )
        mappings.append(mapping)
        remaining_edges = stage(
            _distinct_edges(
                _map_to_representatives(
                    _map_to_representatives(remaining_edges, "a", mapping), "b", mapping
                )
            )
        )
    labels = remaining_edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        labels = _map_to_representatives(mapping, "leader", labels)
    return labels


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    staged_labels = stage(labels)
    components = staged_labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(staged_labels, components, ["leader"]).drop("leader")


def edge_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from an edge list with endpoints ``a`` and ``b``.

    The output schema matches ``connected_components``. Self-loops and edges with a null endpoint are ignored.
    """
    return _relabel_by_min_node(_label_nodes(edges))


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component`` (the smallest node in it) and the component's ``size``.

    Group members are linked to the group's smallest node rather than pairwise. A null group creates no edges.
    """
    distinct_memberships = stage(
        memberships.filter(F.isnotnull("node")).select("node", "group").distinct()
    )
    min_nodes = (
        distinct_memberships.groupBy("group")
        .agg(F.min("node").alias("b"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    edges = lookup_join(distinct_memberships, min_nodes, ["group"]).select(
        F.col("node").alias("a"), "b"
    )
    nodes = (
        distinct_memberships.select("node")
        .distinct()
        .withColumn("leader", F.col("node"))
    )
    return _relabel_by_min_node(
        _map_to_representatives(nodes, "leader", _label_nodes(edges))
    )
