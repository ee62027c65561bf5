"""Enrich box score rows with the season, date and outcome from ``games``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import desc_nulls_last_order
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.raw import GAME_DETAILS, GAMES

RESULT_COLUMNS = ("game_id", "season", "home_team_id", "home_team_wins")


def join_game_outcomes(box_scores: DataFrame, games: DataFrame) -> DataFrame:
    """Left join box scores to all matching ``games`` rows and add ``win`` as 1 or 0.

    ``win`` is 1 for the home team's rows if the home team won, and for any other team's rows if it lost.
    """
    is_home_team = F.col("team_id") == F.col("home_team_id")
    home_team_wins = F.col("home_team_wins")
    is_win = (home_team_wins == is_home_team.cast("int")).eqNullSafe(True)
    return lookup_join(box_scores, games, ["game_id"], "left").withColumn(
        "win", is_win.cast("int")
    )


def deduplicate_games(games: DataFrame) -> DataFrame:
    """Return one row per game, preferring a row with a result over a stale row without one."""
    precedence = desc_nulls_last_order("home_team_wins", "season", "home_team_id")
    return deduplicate(games.select(*RESULT_COLUMNS), ["game_id"], precedence)


def with_game_column(df: DataFrame, games: DataFrame, column: str) -> DataFrame:
    """Add the maximum ``column`` value for each row's game, dropping rows whose game has no non-null value."""
    game_lookup = (
        games.filter(F.isnotnull(column))
        .groupBy("game_id")
        .agg(F.max(column).alias(column))
    )
    return lookup_join(df, game_lookup, ["game_id"])


def game_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every box score row with its season and win flag. Duplicate ``games`` rows fan out the join."""
    return join_game_outcomes(
        GAME_DETAILS.read(spark, source_dir), GAMES.read(spark, source_dir)
    ).select(
        "player_id",
        "player_name",
        "team_id",
        "team_city",
        "season",
        "game_id",
        F.zeroifnull("pts").alias("player_pts"),
        "win",
    )
