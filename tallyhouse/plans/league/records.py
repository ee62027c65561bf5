"""League records: top scorers, scoring streaks, team stints and points percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.sequences import (
    SequenceSpec,
    collapse_runs,
    with_calendar_block,
)
from tallyhouse.plans.league.games import with_game_column
from tallyhouse.sources.raw import GAME_DETAILS, GAMES

_PLAYER_GAME_SEQUENCE = SequenceSpec(
    keys=("player_id",), order=("game_date", "game_id"), block="block"
)
_PERCENTILES = (50, 90, 99)


def _max_per_player_game(box_scores: DataFrame, column: str) -> DataFrame:
    """Return the maximum non-null ``column`` value per player and game, so that duplicate rows count once."""
    valid_rows = box_scores.filter(~any_null(["game_id", "player_id", column]))
    return valid_rows.groupBy("player_id", "game_id").agg(F.max(column).alias(column))


def _dated_player_games(
    box_scores: DataFrame, games: DataFrame, column: str
) -> DataFrame:
    player_games = with_game_column(
        _max_per_player_game(box_scores, column), games, "game_date"
    )
    return with_calendar_block(
        player_games, _PLAYER_GAME_SEQUENCE, "game_date", census=box_scores
    )


def aggregate_season_points(box_scores: DataFrame, games: DataFrame) -> DataFrame:
    """Compute ``total_pts`` and ``games_played`` per player and season."""
    return (
        with_game_column(_max_per_player_game(box_scores, "pts"), games, "season")
        .groupBy("season", "player_id")
        .agg(F.sum("pts").alias("total_pts"), F.count("*").alias("games_played"))
    )


def season_top_scorers(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """Return each season's top scorers, including ties. Each task shuffles only its local top-ranked rows."""
    totals = aggregate_season_points(
        GAME_DETAILS.read(spark, source_dir), GAMES.read(spark, source_dir)
    )
    season_rank = F.rank().over(
        Window.partitionBy("season").orderBy(F.desc("total_pts"))
    )
    return totals.withColumn("place", season_rank).filter(F.col("place") <= top)


def player_scoring_streaks(
    spark: SparkSession, source_dir: str, above: int = 10
) -> DataFrame:
    """Return each player's longest streak of games with more than ``above`` points. Missed games do not break it."""
    player_games = _dated_player_games(
        GAME_DETAILS.read(spark, source_dir), GAMES.read(spark, source_dir), "pts"
    )
    runs = collapse_runs(
        player_games.withColumn("scoring", F.col("pts") > above),
        _PLAYER_GAME_SEQUENCE,
        "scoring",
        "game_date",
    )
    is_scoring_run = F.col("scoring")
    return deduplicate(
        runs, ["player_id"], [F.desc("scoring"), F.desc("length"), F.asc("run")]
    ).select(
        "player_id",
        F.when(is_scoring_run, F.col("length"))
        .otherwise(0)
        .cast("int")
        .alias("longest_streak"),
        F.when(is_scoring_run, F.col("first")).alias("start_date"),
        F.when(is_scoring_run, F.col("last")).alias("end_date"),
    )


def player_team_stints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each player's team history, with one date range per run of consecutive games for the same team."""
    player_games = _dated_player_games(
        GAME_DETAILS.read(spark, source_dir), GAMES.read(spark, source_dir), "team_id"
    )
    return collapse_runs(
        player_games, _PLAYER_GAME_SEQUENCE, "team_id", "game_date"
    ).select(
        "player_id",
        F.col("run").cast("int").alias("stint"),
        "team_id",
        F.col("first").alias("start_date"),
        F.col("last").alias("end_date"),
        F.col("length").alias("game_count"),
    )


def approx_points_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the median and upper percentiles of points per box score row for each season.

    Points have low cardinality, so a histogram is smaller than a quantile sketch and gives exact
    results. Rows are pre-aggregated per game before the join to ``games``.
    """
    box_scores = GAME_DETAILS.read(spark, source_dir).filter(
        ~any_null(["game_id", "pts"])
    )
    season_window = Window.partitionBy("season")
    row_count = F.sum("count")

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("at_or_below") * 100 >= F.col("line_count") * percent
        return F.min(F.when(meets_threshold, F.col("pts"))).alias(f"p{percent}")

    return (
        with_game_column(
            box_scores.groupBy("game_id", "pts").count(),
            GAMES.read(spark, source_dir),
            "season",
        )
        .groupBy("season", "pts")
        .agg(row_count.alias("count"))
        .withColumns(
            {
                "line_count": row_count.over(season_window),
                "at_or_below": row_count.over(season_window.orderBy("pts")),
            }
        )
        .groupBy("season", "line_count")
        .agg(*map(percentile, _PERCENTILES))
    )
