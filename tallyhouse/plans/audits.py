"""Data quality checks to run on the raw sources before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tallyhouse.operators.quality import (
    find_domain_violations,
    find_orphan_keys,
    find_primary_key_violations,
    reconcile,
)
from tallyhouse.operators.sketches import profile_columns
from tallyhouse.operators.spine import find_gaps, latest_period
from tallyhouse.plans.league.player_careers import SCORING_CLASS_TIERS
from tallyhouse.sources.raw import (
    DEVICES,
    GAME_DETAILS,
    GAMES,
    PLAYER_SEASONS,
    PLAYERS,
    SOURCES,
    WEB_EVENTS,
)

# Maps each check name to (referencing table, referenced table, join key).
FOREIGN_KEYS = {
    "event_without_device": (WEB_EVENTS, DEVICES, "device_id"),
    "detail_without_game": (GAME_DETAILS, GAMES, "game_id"),
    "game_without_details": (GAMES, GAME_DETAILS, "game_id"),
}


def player_seasons_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the null or duplicate (player, season) keys that would violate a primary key constraint."""
    return find_primary_key_violations(
        PLAYER_SEASONS.read(spark, source_dir), ["player_name", "season"]
    )


def scoring_class_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ``players`` rows whose scoring class is not an allowed label."""
    scoring_classes = PLAYERS.read(spark, source_dir).select(
        "player_name", "current_season", "scoring_class"
    )
    return find_domain_violations(
        scoring_classes, "scoring_class", SCORING_CLASS_TIERS.labels
    )


def players_snapshot_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ranges of seasons missing from each player's snapshots, which should be dense."""
    players = PLAYERS.read(spark, source_dir)
    gaps = find_gaps(
        players,
        ["player_name"],
        "current_season",
        latest_period(players, "current_season"),
    )
    gap_length = (F.col("gap_end") - F.col("gap_start") + 1).alias("missing_seasons")
    return gaps.select("player_name", "gap_start", "gap_end", gap_length, "is_open")


def player_activity_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the active seasons that appear in only one of ``players`` and ``player_seasons``."""
    active_seasons = (
        PLAYERS.read(spark, source_dir)
        .filter("is_active")
        .withColumnRenamed("current_season", "season")
    )
    player_seasons = PLAYER_SEASONS.read(spark, source_dir)
    return reconcile(
        active_seasons,
        player_seasons,
        ["player_name", "season"],
        names=(PLAYERS.name, PLAYER_SEASONS.name),
    )


def source_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orphan keys for events without a device, box scores without a game, and games without box scores."""
    reports = (
        find_orphan_keys(
            child_table.read(spark, source_dir),
            parent_table.read(spark, source_dir),
            key,
        ).select(
            F.lit(check_name).alias("check_name"),
            F.col(key).alias("key_value"),
            "row_count",
        )
        for check_name, (child_table, parent_table, key) in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.union, reports)


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count, null count and approximate distinct count of every scalar source column."""
    profiles = []
    for source in SOURCES:
        df = source.read(spark, source_dir)
        scalar_cols = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
        profiles.append(
            profile_columns(df, scalar_cols).select(
                F.lit(source.name).alias("table_name"), "*"
            )
        )
    return reduce(DataFrame.union, profiles)
