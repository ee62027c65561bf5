"""SCD Type 2 history of each player's scoring class and activity, built from the upstream ``players`` snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.scd import (
    HistorySpec,
    assign_streaks,
    find_history_violations,
    scd2_backfill,
    scd2_classify,
    scd2_extend,
)
from tallyhouse.operators.spine import forward_fill, latest_period
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.raw import PLAYER_SEASONS, PLAYERS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Warehouse

PLAYER_HISTORY_SPEC = HistorySpec(
    keys=("player_name",),
    period="current_season",
    tracked=("scoring_class", "is_active"),
    start="start_season",
    end="end_season",
)

# No domain constraint: the history must preserve unknown class labels. scoring_class_violations reports them.
PLAYERS_HISTORY = TableSpec(
    name="players_scd",
    schema="player_name string, scoring_class string, is_active boolean, "
    "start_season int, end_season int, current_season int",
    key=("player_name", "start_season"),
    period="current_season",
)


def advance_player_history(
    warehouse: Warehouse, players: DataFrame, season: int
) -> None:
    """Merge the snapshot for ``season`` into the previous history and write the result."""
    history = warehouse.table(PLAYERS_HISTORY)
    history.replace_periods(
        scd2_extend(
            history.read_previous(season), players, PLAYER_HISTORY_SPEC, season
        ),
        [season],
    )


def players_change_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every snapshot row with its previous values, a change flag and an id for its streak of unchanged values."""
    snapshots = PLAYERS.read(spark, source_dir).select(
        "player_name", "current_season", *PLAYER_HISTORY_SPEC.tracked
    )
    return assign_streaks(snapshots, PLAYER_HISTORY_SPEC)


def players_scd_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``players_scd`` as of the latest season and return the stored rows."""
    history = Warehouse(spark, warehouse_dir).table(PLAYERS_HISTORY)
    history.replace(scd2_backfill(PLAYERS.read(spark, source_dir), PLAYER_HISTORY_SPEC))
    return history.read()


def players_scd_classify(
    spark: SparkSession, source_dir: str, season: int = 2022
) -> DataFrame:
    """Preview the merge of ``season``, classifying rows as historical, unchanged, changed, missing or new."""
    players = PLAYERS.read(spark, source_dir)
    history = checkpoint(scd2_backfill(players, PLAYER_HISTORY_SPEC, as_of=season - 1))
    return scd2_classify(history, players, PLAYER_HISTORY_SPEC, season).select(
        "player_name",
        "status",
        "start_season",
        "end_season",
        F.col("old.scoring_class").alias("old_class"),
        F.col("old.is_active").alias("old_active"),
        F.col("new.scoring_class").alias("new_class"),
        F.col("new.is_active").alias("new_active"),
    )


def players_scd_increment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = 2022,
) -> DataFrame:
    """Merge ``season`` into the previous season's history and return the result, which matches a full rebuild."""
    warehouse = Warehouse(spark, warehouse_dir)
    players = PLAYERS.read(spark, source_dir)
    history = warehouse.table(PLAYERS_HISTORY)
    history.replace_periods(
        scd2_backfill(players, PLAYER_HISTORY_SPEC, as_of=season - 1), [season - 1]
    )
    advance_player_history(warehouse, players, season)
    return history.read([season])


def players_scd_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find gaps, overlaps and unmerged intervals in the latest stored history, backfilling first if none exists."""
    warehouse = Warehouse(spark, warehouse_dir)
    history = warehouse.table(PLAYERS_HISTORY)
    if not history.version():
        players_scd_backfill(spark, source_dir, warehouse.path)
    return find_history_violations(
        history.read(history.periods()[-1:]), PLAYER_HISTORY_SPEC
    )


def players_snapshot_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the snapshot rows needed to fill the gaps in ``players``.

    Each row forward-fills the last known scoring class and is active if ``player_seasons`` lists the season.
    """
    snapshots = PLAYERS.read(spark, source_dir).withColumnRenamed(
        "current_season", "carried_from"
    )
    latest_season = latest_period(snapshots, "carried_from")
    filled = forward_fill(
        snapshots, ["player_name"], "carried_from", through=latest_season, into="season"
    )
    active_seasons = (
        PLAYER_SEASONS.read(spark, source_dir).groupBy("player_name", "season").count()
    )
    return (
        filled.filter(F.col("season") > F.col("carried_from"))
        .join(active_seasons, ["player_name", "season"], "left")
        .withColumns(
            {"current_season": F.col("season"), "is_active": F.isnotnull("count")}
        )
        .select(
            "player_name",
            "current_season",
            "scoring_class",
            "is_active",
            "carried_from",
        )
    )
