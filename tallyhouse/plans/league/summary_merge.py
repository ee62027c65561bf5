"""Incremental merge of box score deliveries into the points and wins summary.

Points are additive across deliveries, but a game whose lines span two deliveries must count as only one win.
A ledger, maintained by both rebuilds and merges, therefore tracks the wins that have already been counted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.rollup import (
    LEVEL_COLUMN,
    add_to_totals,
    get_dimensions,
    multi_grain_rollup,
)
from tallyhouse.plans.league.box_scores import DELIVERY_CUTOFF, split_by_load_date
from tallyhouse.plans.league.summary import (
    POINTS_WINS_LEDGER,
    GRAINS,
    NAMESAKES_COLUMN,
    POINTS_COLUMN,
    POINTS_WINS,
    WINS_COLUMN,
    to_summary_rows,
    to_ledger_entries,
    rebuild_points_wins,
    build_scored_lines,
)
from tallyhouse.scratch import release_staged, stage
from tallyhouse.sources.raw import GAME_DETAILS, GAMES
from tallyhouse.sources.tables import DeliveryMarker, MissingSnapshot, Warehouse


def _compute_increments(scored_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Compute the points and wins a delivery adds to each affected group. ``ledger_df`` must cover its games."""
    counted_wins_df = ledger_df.withColumnRenamed("game_id", "won_game").withColumn(
        "counted", F.lit(True)
    )
    combined_df = scored_df.unionByName(counted_wins_df, allowMissingColumns=True)
    per_game_grains = {
        level: (*columns, "won_game") for level, columns in GRAINS.items()
    }
    is_new_win = F.isnotnull("won_game") & F.isnull("counted")
    return to_summary_rows(
        multi_grain_rollup(
            combined_df,
            per_game_grains,
            [F.sum("points").alias("points"), F.max("counted").alias("counted")],
        )
        .filter(F.isnotnull("points"))
        .groupBy(*get_dimensions(GRAINS), LEVEL_COLUMN)
        .agg(
            F.sum("points").alias(POINTS_COLUMN),
            F.count_if(is_new_win).alias(WINS_COLUMN),
        )
    )


def merge_points_wins(
    warehouse: Warehouse, lines_df: DataFrame, games_df: DataFrame, delivery: str
) -> DataFrame:
    """Merge box score lines into ``player_points_team_wins``, once per ``delivery``, and return the affected groups.

    Only those groups are upserted. The ledger is written last, so a run that fails between the two writes can be
    completed by retrying it. Raises ``MissingSnapshot`` if the summary and its ledger are otherwise out of sync.
    """
    summary_table = warehouse.table(POINTS_WINS)
    ledger_table = warehouse.table(POINTS_WINS_LEDGER)
    marker = DeliveryMarker(delivery)
    if unmatched_feeds := (summary_table.feeds() ^ ledger_table.feeds()) - {delivery}:
        raise MissingSnapshot(
            f"The summary and its ledger hold {sorted(unmatched_feeds)} only in part; run that again, or rebuild them."
        )
    scored_df = stage(build_scored_lines(lines_df, games_df))
    wins_df = to_ledger_entries(scored_df)
    increments_df = stage(
        _compute_increments(scored_df, ledger_table.read_for(wins_df, "game_id"))
    )
    if not summary_table.has(marker):
        existing_df = summary_table.read_for(increments_df, "player_id")
        summary_table.upsert(
            add_to_totals(
                existing_df,
                increments_df,
                POINTS_WINS.key,
                [POINTS_COLUMN, WINS_COLUMN],
            ),
            marker,
        )
    ledger_table.append(wins_df, marker)
    release_staged(scored_df)
    return null_safe_join(
        summary_table.read_for(increments_df, "player_id"),
        increments_df,
        POINTS_WINS.key,
        "left_semi",
    )


def points_wins_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DELIVERY_CUTOFF,
) -> DataFrame:
    """Rebuild the summary from lines loaded before ``cutoff``, merge the rest, and return the affected groups."""
    warehouse = Warehouse(spark, warehouse_dir)
    games_df = GAMES.read(spark, source_dir)
    initial_df, incremental_df = split_by_load_date(
        GAME_DETAILS.read(spark, source_dir), cutoff
    )
    rebuild_points_wins(warehouse, initial_df, games_df)
    return merge_points_wins(
        warehouse, incremental_df, games_df, delivery=f"since {cutoff}"
    ).drop(NAMESAKES_COLUMN)
