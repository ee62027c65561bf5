"""Record linkage between season records, which identify players only by name, and box scores, which use ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.lifecycle import lifecycle_state
from tallyhouse.operators.linkage import link_names
from tallyhouse.plans.league.games import with_game_column
from tallyhouse.plans.league.player_states import SEASON_STATE_LABELS
from tallyhouse.plans.league.records import aggregate_season_points
from tallyhouse.sources.raw import GAME_DETAILS, GAMES, PLAYER_SEASONS, PLAYERS


def player_name_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link each name and active season to a box score player id, with its lifecycle state and points.

    Returns one row per name variant and season listed in ``player_seasons`` or marked active in ``players``.
    ``player_id`` is null where ``match`` is ambiguous or unmatched. ``season_state`` is computed per
    ``player_key``, which all variants of a player's name share, so a misspelling causes no false retirement.
    """
    box_scores = GAME_DETAILS.read(spark, source_dir)
    games = GAMES.read(spark, source_dir)
    snapshots = (
        PLAYERS.read(spark, source_dir)
        .filter("is_active")
        .select("player_name", "current_season")
    )
    records = (
        PLAYER_SEASONS.read(spark, source_dir)
        .select("player_name", "season")
        .union(snapshots)
    )
    roster = with_game_column(box_scores, games, "season").select(
        "player_name", "season", "player_id"
    )

    id_key = F.concat(F.lit("id:"), "id")
    name_key = F.concat(F.lit("name:"), F.coalesce("folded", "name"))
    links = link_names(
        records.toDF("name", "period"), roster.toDF("name", "period", "id")
    ).select(
        F.col("name").alias("player_name"),
        F.col("period").alias("season"),
        F.col("id").alias("player_id"),
        "match",
        F.coalesce(id_key, name_key).alias("player_key"),
    )
    played_previous_season = (
        F.lag("season").over(Window.partitionBy("player_key").orderBy("season"))
        == F.col("season") - 1
    )
    states = links.select("player_key", "season").distinct()
    states = states.withColumn(
        "season_state",
        lifecycle_state(F.lit(True), played_previous_season, SEASON_STATE_LABELS),
    )
    links_with_state = lookup_join(links, states, ["player_key", "season"])
    return lookup_join(
        links_with_state,
        aggregate_season_points(box_scores, games),
        ["player_id", "season"],
        "left",
    )
