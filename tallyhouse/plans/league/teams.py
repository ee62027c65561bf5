"""Team performance metrics derived from game results only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.operators.ratings import colley_ratings
from tallyhouse.operators.sequences import (
    SequenceSpec,
    sliding_sum,
    with_calendar_block,
)
from tallyhouse.sources.raw import GAMES

_TEAM_RESULT_SEQUENCE = SequenceSpec(
    keys=("team_id",), order=("game_date", "game_id", "won"), block="block"
)


def _filter_decided_games(games: DataFrame, *required_columns: str) -> DataFrame:
    return games.filter(
        F.col("home_team_wins").isin(0, 1) & ~any_null(["game_id", *required_columns])
    )


def team_best_stretch(
    spark: SparkSession, source_dir: str, games: int = 90
) -> DataFrame:
    """Return each team's highest win count in a sliding window of ``games`` games, and when it was first reached."""
    team_results = F.array(
        F.struct(
            F.col("home_team_id").alias("team_id"), F.col("home_team_wins").alias("won")
        ),
        F.struct(
            F.col("visitor_team_id").alias("team_id"),
            (1 - F.col("home_team_wins")).alias("won"),
        ),
    )
    results_df = (
        _filter_decided_games(GAMES.read(spark, source_dir), "game_date")
        .select("game_date", "game_id", F.inline(team_results))
        .filter(F.isnotnull("team_id"))
    )
    blocked_df = with_calendar_block(
        results_df.distinct(), _TEAM_RESULT_SEQUENCE, "game_date", census=results_df
    )
    best_stretch = F.max(
        F.struct("sliding_sum", -F.col("position"), "game_date", "game_id")
    )
    return (
        sliding_sum(blocked_df, _TEAM_RESULT_SEQUENCE, "won", games)
        .groupBy("team_id")
        .agg(
            F.count("*").alias("results"),
            best_stretch["sliding_sum"].cast("int").alias("most_wins"),
            best_stretch["game_date"].alias("end_date"),
            best_stretch["game_id"].alias("end_game_id"),
        )
    )


def team_strength_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each team's wins, losses and Colley rating per season. The rating adjusts for strength of schedule."""
    home_id = F.col("home_team_id")
    visitor_id = F.col("visitor_team_id")
    home_won = F.col("home_team_wins") == 1
    matches_df = (
        _filter_decided_games(GAMES.read(spark, source_dir), "season")
        .filter(home_id != visitor_id)
        .select("game_id", "season", home_id, visitor_id, "home_team_wins")
        .distinct()
        .withColumn("winner", F.when(home_won, home_id).otherwise(visitor_id))
        .withColumn("loser", F.when(home_won, visitor_id).otherwise(home_id))
    )
    return colley_ratings(matches_df, "season").withColumnRenamed("team", "team_id")
