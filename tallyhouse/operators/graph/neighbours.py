"""Exact sums over each node's distinct neighbours.

Summing group totals would count a neighbour once per shared group, and enumerating the pairs in a
very large group is quadratic in its size. Groups are therefore handled according to size:

* A small group is expanded into its members' adjacency lists, at a bounded cost per membership.
* A large group (the ``crowd`` column) is never expanded. Two members contribute to each other's sums
  only through the largest such group they share. Members that belong to the same set of larger groups
  form an equivalence class (the ``section`` column), and two classes exchange their totals if they have
  no larger group in common. The largest group is thus a single class, regardless of its size.

Both cases produce adjacency lists of integer ids. A large group has no more classes than members, so its lists
are never longer than if it had been expanded, and a group costs about the same on either side of the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import release_staged, stage

MAX_EXPANDED_GROUP_SIZE = 256
# Adjacency lists longer than this are split across multiple rows.
_ADJACENCY_LIST_SIZE = 4096


@dataclass(frozen=True)
class Neighbourhoods:
    """A graph prepared for repeated aggregation: an integer ``id`` per node and the ``hops`` to its neighbours.

    Each hop is a message-passing step in which every ``id`` sends its value, multiplied by ``sign``, to the ids
    in ``others``. A graph without large groups has one hop. With large groups, a preceding hop aggregates values
    into equivalence classes and a following hop distributes the class totals to their members.
    """

    nodes: DataFrame
    hops: list[DataFrame]

    def degrees(self) -> DataFrame:
        """Return the number of ``neighbours`` of each ``id``, excluding isolated nodes."""
        return self.gather(self.nodes.select("id", F.lit(0).alias("value"))).drop(
            "total"
        )

    def gather(self, values: DataFrame) -> DataFrame:
        """Sum ``value`` over the neighbours of each non-isolated ``id``, returning ``total`` and ``neighbours``."""
        sums = values.select(
            "id", F.col("value").alias("total"), F.lit(1).alias("neighbours")
        )
        for hop in self.hops:
            sums = (
                lookup_join(hop, sums, ["id"])
                .withColumn("id", F.explode("others"))
                .groupBy("id")
                .agg(
                    *(
                        F.sum(F.col("sign") * F.col(name)).alias(name)
                        for name in ("total", "neighbours")
                    )
                )
            )
        return sums


def _to_adjacency_lists(pairs: DataFrame) -> DataFrame:
    """Build a hop from each ``id`` to every ``other`` it is paired with, hashed into ``list_rows`` buckets."""
    grouped = pairs.groupBy("id", F.pmod(F.hash("other"), "list_rows")).agg(
        F.collect_set("other").alias("others")
    )
    return grouped.select("id", "others", F.lit(1).alias("sign"))


def _to_single_edge_hop(
    df: DataFrame, src_col: str, dst_col: str, sign: int = 1
) -> DataFrame:
    return df.select(
        F.col(src_col).alias("id"),
        F.array(dst_col).alias("others"),
        F.lit(sign).alias("sign"),
    )


def _exclude_shared_large_groups(
    pairs: DataFrame, memberships: DataFrame, group_filter: Column
) -> DataFrame:
    """Drop the pairs whose nodes ``a`` and ``b`` share a large group that matches ``group_filter``.

    The lookup starts from the node that belongs to fewer large groups.
    """
    min_node, max_node = (func("a", "b") for func in (F.least, F.greatest))
    candidates = pairs.filter(min_node["crowds"] > 0)
    large_groups = memberships.select("id", "crowd", "size").toDF(
        "member", "shared", "shared_size"
    )
    min_node_groups = lookup_join(
        candidates.withColumn("member", min_node["member"]),
        large_groups,
        ["member"],
        condition=group_filter,
    )
    overlapping = lookup_join(
        min_node_groups.withColumn("member", max_node["member"]),
        large_groups,
        ["member", "shared"],
        "left_semi",
    )
    disjoint = candidates.select("id", "other", "list_rows").subtract(
        overlapping.select("id", "other", "list_rows")
    )
    return (
        pairs.filter(min_node["crowds"] == 0).select(disjoint.columns).union(disjoint)
    )


def _small_group_pairs(small_groups: DataFrame, nodes: DataFrame) -> DataFrame:
    node = F.struct("crowds", F.col("id").alias("member"))
    return (
        lookup_join(small_groups, nodes, ["node"])
        .groupBy("group")
        .agg(F.collect_list(F.struct(node.alias("a"), "list_rows")).alias("members"))
        .select(F.inline("members"), "members")
        .select("a", "list_rows", F.explode("members.a").alias("b"))
        .withColumns({"id": F.col("a.member"), "other": F.col("b.member")})
        .filter(F.col("id") != F.col("other"))
    )


def _build_large_group_hops(
    large_groups: DataFrame, nodes: DataFrame, small_pairs: DataFrame
) -> list[DataFrame]:
    # An equivalence class is keyed by its group and a 128-bit digest of its larger groups. Class ids are negative.
    largest_first = Window.partitionBy("id").orderBy(F.desc("size"), F.desc("crowd"))
    preceding = largest_first.rowsBetween(Window.unboundedPreceding, -1)
    digest = {
        half: F.zeroifnull(F.bit_xor(F.xxhash64("crowd", F.lit(half))).over(preceding))
        for half in ("low", "high")
    }
    members = lookup_join(large_groups, nodes, ["node"]).select("id", "crowd", "size")
    memberships = stage(
        members.withColumns({**digest, "crowds": F.count("*").over(preceding)})
    )
    classes = stage(
        memberships.groupBy("crowd", "size", "crowds", *digest)
        .agg(F.min("id").alias("member"))
        .withColumn("section", -1 - F.monotonically_increasing_id())
    )
    class_members = lookup_join(
        memberships.drop("size", "crowds"), classes, ["crowd", *digest]
    )

    representative = F.struct("crowds", "member")
    num_buckets = F.ceil(F.col("size") / _ADJACENCY_LIST_SIZE).alias("list_rows")
    src_classes = classes.select(
        "crowd",
        "size",
        num_buckets,
        F.col("section").alias("id"),
        representative.alias("a"),
    )
    dst_classes = classes.select(
        "crowd", F.col("section").alias("other"), representative.alias("b")
    )
    class_pairs = lookup_join(src_classes, dst_classes, ["crowd"])
    is_larger = F.array("shared_size", "shared") > F.array("size", "crowd")
    pairs = _exclude_shared_large_groups(small_pairs, memberships, F.lit(True)).union(
        _exclude_shared_large_groups(class_pairs, memberships, is_larger)
    )
    self_loops = _to_single_edge_hop(nodes, "id", "id")
    # A node receives its own value exactly once, through its largest group. A negative self-loop cancels it.
    negative_self_loops = _to_single_edge_hop(
        nodes.filter(F.col("crowds") > 0), "id", "id", sign=-1
    )
    hops = [
        stage(self_loops.union(_to_single_edge_hop(class_members, "id", "section"))),
        stage(_to_adjacency_lists(pairs).union(negative_self_loops)),
        stage(self_loops.union(_to_single_edge_hop(class_members, "section", "id"))),
    ]
    release_staged(memberships, classes)
    return hops


def build_neighbourhoods(
    memberships: DataFrame, max_expanded_group_size: int = MAX_EXPANDED_GROUP_SIZE
) -> Neighbourhoods:
    """Prepare a graph for neighbour aggregation.

    ``max_expanded_group_size`` is the threshold between small and large groups. It affects only
    performance, never the results.
    """
    distinct_memberships = stage(
        memberships.filter(F.isnotnull("node")).select("node", "group").distinct()
    )
    group_sizes = (
        distinct_memberships.dropna()
        .groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    groups = stage(group_sizes.withColumn("crowd", F.monotonically_increasing_id()))
    sized_memberships = lookup_join(distinct_memberships, groups, ["group"], "left")
    is_small = F.col("size") <= max_expanded_group_size
    num_buckets = F.ceil(F.sum(F.when(is_small, F.col("size"))) / _ADJACENCY_LIST_SIZE)
    nodes = stage(
        sized_memberships.groupBy("node")
        .agg(num_buckets.alias("list_rows"), F.count_if(~is_small).alias("crowds"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    small_pairs = _small_group_pairs(sized_memberships.filter(is_small), nodes)
    if groups.filter(~is_small).isEmpty():
        hops = [stage(_to_adjacency_lists(small_pairs))]
    else:
        hops = _build_large_group_hops(
            sized_memberships.filter(~is_small), nodes, small_pairs
        )
    release_staged(distinct_memberships, groups)
    return Neighbourhoods(nodes.select("node", "id"), hops)
