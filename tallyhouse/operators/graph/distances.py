"""Breadth-first search over the bipartite node-group graph, which avoids generating pairs of group members."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import stage

# Pruning fewer visited nodes than this is not worth the cost of rewriting the memberships.
_WORTH_DROPPING = 1000


def shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` to every ``node`` reachable from ``sources``, with no depth limit.

    ``memberships`` is scanned twice per level, so it should be materialised. Visited nodes are pruned
    from it whenever they exceed half of its nodes, which keeps the long tail of levels cheap.
    """
    (remaining_count,) = memberships.agg(F.approx_count_distinct("node")).first()
    levels: list[DataFrame] = []
    frontier = stage(sources.select("node").distinct())
    visited_count = 0
    while frontier_size := frontier.count():
        levels.append(frontier)
        groups = (
            lookup_join(memberships, frontier, ["node"], "left_semi")
            .select("group")
            .distinct()
        )
        visited_count += frontier_size
        if visited_count > max(remaining_count / 2, _WORTH_DROPPING):
            memberships = stage(
                lookup_join(
                    memberships, reduce(DataFrame.union, levels), ["node"], "left_anti"
                )
            )
            remaining_count = remaining_count - visited_count
            visited_count = 0
        neighbours = (
            lookup_join(memberships, groups, ["group"], "left_semi")
            .select("node")
            .distinct()
        )
        # An already visited neighbour can only be in the current or the previous level.
        frontier = stage(
            neighbours.join(reduce(DataFrame.union, levels[-2:]), "node", "left_anti")
        )
    distance_dfs = (
        level.withColumn("distance", F.lit(depth))
        for depth, level in enumerate([*levels, frontier])
    )
    return reduce(DataFrame.union, distance_dfs)
