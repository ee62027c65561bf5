"""Streaming deduplication and team totals for box score lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.operators.dedup import get_rows_to_upsert
from tallyhouse.operators.rollup import add_to_totals
from tallyhouse.plans.league.box_scores import GAME_BUCKET_EXPR, LINE_KEY
from tallyhouse.plans.league.games import join_game_outcomes, deduplicate_games
from tallyhouse.scratch import release_staged, stage
from tallyhouse.sources.raw import GAME_DETAILS, GAMES
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import DeliveryMarker, Warehouse
from tallyhouse.streaming.repeats import first_arrivals
from tallyhouse.streaming.runner import Stream

FIRST_SEEN_LINES = TableSpec(name="box_scores_first_seen", schema=GAME_DETAILS.schema)
COUNTED_LINES = TableSpec(
    name="team_lines_counted",
    schema="game_id bigint, team_id bigint, player_id bigint, loaded_at timestamp_ntz, pts int",
    key=LINE_KEY,
    bucket=GAME_BUCKET_EXPR,
    nullable_key=True,
)
TEAM_TOTALS = TableSpec(
    name="team_totals",
    schema="team_id bigint, season int, total_pts bigint, game_count bigint, total_wins bigint",
    key=("team_id", "season"),
    bucket="pmod(zeroifnull(season), 100)",
    nullable_key=True,
)


def game_details_dedup_stream(warehouse: Warehouse) -> Stream:
    """Build a stream that appends the first line per key to ``box_scores_first_seen``. The state store tracks seen keys."""
    table = warehouse.table(FIRST_SEEN_LINES)

    def process_batch(batch_df: DataFrame, delivery: DeliveryMarker) -> None:
        if table.has(delivery):
            # The state store only commits a batch that has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, delivery)

    return Stream(
        warehouse,
        FIRST_SEEN_LINES.name,
        GAME_DETAILS,
        process_batch,
        lambda df: first_arrivals(df, LINE_KEY),
    )


def _compute_team_increments(
    changed_df: DataFrame, counted_df: DataFrame, games_df: DataFrame
) -> DataFrame:
    """Compute team-season deltas from new and corrected lines. A game is counted when the team's first line arrives."""
    counted_games_df = (
        counted_df.select("game_id", "team_id")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    game_deltas_df = (
        changed_df.groupBy("game_id", "team_id")
        .agg(
            F.sum(
                F.zeroifnull("pts").cast("long") - F.zeroifnull("replaces.pts")
            ).alias("pts")
        )
        .join(counted_games_df, ["game_id", "team_id"], "left")
    )
    return (
        join_game_outcomes(game_deltas_df, deduplicate_games(games_df))
        .groupBy(*TEAM_TOTALS.key)
        .agg(
            F.sum("pts").alias("total_pts"),
            F.count_if(F.isnull("known")).alias("game_count"),
            F.count_if(F.isnull("known") & (F.col("win") == 1)).alias("total_wins"),
        )
    )


def team_totals_stream(warehouse: Warehouse, games_df: DataFrame) -> Stream:
    """Build a stream that incrementally updates ``team_totals`` from each batch of lines and corrections.

    Applying a correction requires the line it replaces, so counted lines are also persisted in a table. Each
    batch reads only the buckets for its games from that table, and only its seasons from the totals.
    """
    lines_table = warehouse.table(COUNTED_LINES)
    totals_table = warehouse.table(TEAM_TOTALS)

    def process_batch(batch_df: DataFrame, delivery: DeliveryMarker) -> None:
        if lines_table.has(delivery):
            return
        valid_df = batch_df.filter(~any_null(["game_id", "team_id"])).select(
            COUNTED_LINES.columns
        )
        counted_df = lines_table.read_for(batch_df, "game_id")
        changed_df = stage(
            get_rows_to_upsert(counted_df, valid_df, LINE_KEY, ["loaded_at", "pts"])
        )
        if not totals_table.has(delivery):
            increments_df = stage(
                _compute_team_increments(changed_df, counted_df, games_df)
            )
            existing_df = totals_table.read_for(increments_df, "team_id")
            measures = ["total_pts", "game_count", "total_wins"]
            totals_table.upsert(
                add_to_totals(existing_df, increments_df, TEAM_TOTALS.key, measures),
                delivery,
            )
            release_staged(increments_df)
        lines_table.upsert(changed_df, delivery)
        release_staged(changed_df)

    return Stream(warehouse, TEAM_TOTALS.name, GAME_DETAILS, process_batch)


def stream_game_details_dedup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream all box score lines and return the first line seen for each game, team and player."""
    warehouse = Warehouse(spark, warehouse_dir)
    game_details_dedup_stream(warehouse).replay(source_dir)
    return warehouse.table(FIRST_SEEN_LINES).read()


def stream_team_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream all box score lines and their corrections, and return each team's points, games and wins per season."""
    warehouse = Warehouse(spark, warehouse_dir)
    team_totals_stream(warehouse, GAMES.read(spark, source_dir)).replay(source_dir)
    return warehouse.table(TEAM_TOTALS).read()
