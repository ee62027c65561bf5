"""PageRank over distinct neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph.neighbours import Neighbourhoods
from tallyhouse.scratch import release_staged, stage

_HOPS_PER_PLAN = 10


def pagerank(
    graph: Neighbourhoods, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its number of ``neighbours`` and its PageRank ``score``. Scores sum to 1.

    Isolated (dangling) nodes distribute their score evenly across all nodes. They all have the same
    score, so it is tracked as a scalar and no iteration needs a global aggregate.
    """
    degrees = stage(graph.degrees())
    num_nodes = max(graph.nodes.count(), 1)
    num_isolated = num_nodes - degrees.count()
    staging_interval = _HOPS_PER_PLAN // len(graph.hops)

    base_score = 1 / num_nodes
    staged = degrees
    scores = degrees.withColumn("score", F.lit(base_score))
    for iteration in range(1, iterations + 1):
        base_score = (1 - damping + damping * num_isolated * base_score) / num_nodes
        totals = graph.gather(
            scores.select("id", (F.col("score") / F.col("neighbours")).alias("value"))
        )
        scores = totals.select(
            "id", "neighbours", (base_score + damping * F.col("total")).alias("score")
        )
        if iteration % staging_interval == 0:
            scores = stage(scores)
            release_staged(staged)
            staged = scores
    return graph.nodes.join(scores, "id", "left").select(
        "node",
        F.zeroifnull("neighbours").alias("neighbours"),
        F.coalesce("score", F.lit(base_score)).alias("score"),
    )
