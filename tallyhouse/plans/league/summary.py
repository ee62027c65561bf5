"""The ``player_points_team_wins`` table, which aggregates points and wins at three grains, and its leaderboards."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import desc_nulls_last_order
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.rollup import (
    LEVEL_COLUMN,
    OVERALL_LABEL,
    get_dimensions,
    label_dimensions,
    leaderboard,
    multi_grain_rollup,
)
from tallyhouse.plans.league.box_scores import GAME_BUCKET_EXPR, LINE_KEY
from tallyhouse.plans.league.games import (
    RESULT_COLUMNS,
    join_game_outcomes,
    deduplicate_games,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import GAME_DETAILS, GAMES
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import DeliveryMarker, Warehouse

# Grouping columns for each aggregation level of the summary.
GRAINS = {
    "player_pts_by_team": ("player_id", "player_name", "team_id", "team_city"),
    "player_pts_by_season": ("player_id", "player_name", "season"),
    "team": ("team_id", "team_city"),
}
# The same levels grouped by ID only, so a change of player name or team city does not split a total.
ID_GRAINS = {
    "player_pts_by_team": ("player_id", "team_id"),
    "player_pts_by_season": ("player_id", "season"),
    "team": ("team_id",),
}
POINTS_COLUMN = "total_pts_by_player"
WINS_COLUMN = "total_wins_by_team"

# Bitmask that distinguishes a player or city literally named "(Overall)" from a null, keeping group keys unique.
NAMESAKES_COLUMN = "overall_namesakes"

POINTS_WINS = TableSpec(
    name="player_points_team_wins",
    schema="player_id string, player_name string, team_id string, team_city string, season string, "
    f"{POINTS_COLUMN} bigint, {WINS_COLUMN} bigint, {LEVEL_COLUMN} string, {NAMESAKES_COLUMN} int",
    key=(*get_dimensions(GRAINS), LEVEL_COLUMN, NAMESAKES_COLUMN),
    domains={LEVEL_COLUMN: tuple(GRAINS)},
)
# Tracks wins already in the summary so merges do not double-count them. Both tables receive the same deliveries.
POINTS_WINS_LEDGER = TableSpec(
    name="points_wins_ledger",
    schema="game_id bigint, player_id bigint, player_name string, team_id bigint, team_city string, season int",
    bucket=GAME_BUCKET_EXPR,
)


def _won_game_id() -> Column:
    return F.when(F.col("win") == 1, F.col("game_id"))


def build_scored_lines(lines_df: DataFrame, games_df: DataFrame) -> DataFrame:
    """Return each box score line's dimensions, ``points`` and ``won_game`` (the game ID for a win, otherwise null).

    Duplicate game records multiply the points instead of fanning out the join.
    """
    game_counts_df = games_df.groupBy(*RESULT_COLUMNS).agg(F.count("*").alias("copies"))
    points = F.zeroifnull("pts") * F.coalesce("copies", F.lit(1))
    return join_game_outcomes(lines_df, game_counts_df).select(
        *get_dimensions(GRAINS),
        points.alias("points"),
        _won_game_id().alias("won_game"),
    )


def to_ledger_entries(scored_df: DataFrame) -> DataFrame:
    """Convert the winning lines from ``build_scored_lines`` to the ``points_wins_ledger`` schema."""
    return (
        scored_df.filter(F.isnotnull("won_game"))
        .withColumnRenamed("won_game", "game_id")
        .select(POINTS_WINS_LEDGER.columns)
    )


def to_summary_rows(totals_df: DataFrame) -> DataFrame:
    """Convert totals with typed dimensions to the ``player_points_team_wins`` schema."""
    player_flag, city_flag = (
        F.col(name).eqNullSafe(OVERALL_LABEL).cast("int")
        for name in ("player_name", "team_city")
    )
    return label_dimensions(
        totals_df.withColumn(NAMESAKES_COLUMN, player_flag + 2 * city_flag), GRAINS
    )


def build_points_wins_summary(lines_df: DataFrame, games_df: DataFrame) -> DataFrame:
    """Build the rows of ``player_points_team_wins``. Duplicate lines add to the points but never to the wins."""
    measures = [
        F.sum("points").alias(POINTS_COLUMN),
        F.count_distinct("won_game").alias(WINS_COLUMN),
    ]
    return to_summary_rows(
        multi_grain_rollup(build_scored_lines(lines_df, games_df), GRAINS, measures)
    )


def rebuild_points_wins(
    warehouse: Warehouse,
    lines_df: DataFrame,
    games_df: DataFrame,
    marker: DeliveryMarker | None = None,
) -> None:
    """Overwrite the summary and its ledger, skipping either table if it has already recorded ``marker``.

    The rebuilt tables reflect only ``lines_df``; previously merged deliveries are discarded.
    """
    marker = marker or DeliveryMarker(f"rebuild {uuid.uuid4().hex}")

    def overwrite_if_needed(spec: TableSpec, df: DataFrame) -> None:
        if not warehouse.table(spec).has(marker):
            warehouse.table(spec).replace(df, marker)

    run_concurrently(
        warehouse.spark,
        lambda: overwrite_if_needed(
            POINTS_WINS, build_points_wins_summary(lines_df, games_df)
        ),
        lambda: overwrite_if_needed(
            POINTS_WINS_LEDGER,
            to_ledger_entries(build_scored_lines(lines_df, games_df)),
        ),
    )


def points_wins_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``player_points_team_wins`` and the ledger that merges need, and return the stored summary."""
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_points_wins(
        warehouse, GAME_DETAILS.read(spark, source_dir), GAMES.read(spark, source_dir)
    )
    return warehouse.table(POINTS_WINS).read().drop(NAMESAKES_COLUMN)


def _read_or_build_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Read the summary table, building it first if missing. The ledger is not built, since only merges need it."""
    summary_table = Warehouse(spark, warehouse_dir).table(POINTS_WINS)
    if not summary_table.version():
        lines_df = GAME_DETAILS.read(spark, source_dir)
        games_df = GAMES.read(spark, source_dir)
        summary_table.replace(
            build_points_wins_summary(lines_df, games_df), DeliveryMarker("leaderboard")
        )
    return summary_table.read()


def leaderboard_team_wins(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all teams ordered by wins, descending."""
    return leaderboard(
        _read_or_build_summary(spark, source_dir, warehouse_dir),
        "team",
        WINS_COLUMN,
        ["team_city", WINS_COLUMN],
    )


def leaderboard_player_team(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all player-team pairs ordered by points scored, descending."""
    summary_df = _read_or_build_summary(spark, source_dir, warehouse_dir)
    return leaderboard(
        summary_df,
        "player_pts_by_team",
        POINTS_COLUMN,
        ["player_name", POINTS_COLUMN, "team_city"],
    )


def leaderboard_player_season(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all player seasons ordered by points scored, descending."""
    summary_df = _read_or_build_summary(spark, source_dir, warehouse_dir)
    return leaderboard(
        summary_df,
        "player_pts_by_season",
        POINTS_COLUMN,
        ["player_name", POINTS_COLUMN, "season"],
    )


def points_wins_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate points and wins at the three grains, deduplicating lines and games first to avoid inflated totals."""
    lines_df = deduplicate(
        GAME_DETAILS.read(spark, source_dir),
        LINE_KEY,
        desc_nulls_last_order("loaded_at", "pts"),
    )
    outcomes_df = join_game_outcomes(
        lines_df, deduplicate_games(GAMES.read(spark, source_dir))
    )
    measures = [
        F.sum(F.zeroifnull("pts")).alias("total_pts"),
        F.count_distinct(_won_game_id()).alias("total_wins"),
    ]
    rollup_df = multi_grain_rollup(outcomes_df, ID_GRAINS, measures)
    return rollup_df.select(
        LEVEL_COLUMN, *get_dimensions(ID_GRAINS), "total_pts", "total_wins"
    )
