"""Graph metrics on the co-star network, which connects actors who appear in the same film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.graph.distances import shortest_distances
from tallyhouse.operators.graph.neighbours import build_neighbourhoods
from tallyhouse.operators.graph.pagerank import pagerank
from tallyhouse.scratch import stage
from tallyhouse.sources.raw import ACTOR_FILMS


def _actor_film_edges(credits: DataFrame) -> DataFrame:
    return (
        credits.filter(F.isnotnull("actorid"))
        .select("actorid", "filmid")
        .toDF("node", "group")
    )


def costar_influence(
    spark: SparkSession, source_dir: str, iterations: int = 20
) -> DataFrame:
    """Return each actor's distinct co-star count and PageRank in the co-star graph."""
    graph = build_neighbourhoods(_actor_film_edges(ACTOR_FILMS.read(spark, source_dir)))
    return pagerank(graph, iterations).withColumnsRenamed(
        {"node": "actorid", "neighbours": "costars"}
    )


def costar_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each actor's shortest-path distance from the actor with the most films, or null if unreachable."""
    edges = stage(_actor_film_edges(ACTOR_FILMS.read(spark, source_dir)).distinct())
    actors = edges.groupBy("node").agg(F.count("group").alias("films"))
    source_actor = stage(
        actors.orderBy(F.desc("films"), "node").limit(1).select("node")
    )
    return actors.join(shortest_distances(edges, source_actor), "node", "left").select(
        F.col("node").alias("actorid"),
        source_actor.scalar().alias("source_actorid"),
        "distance",
    )
