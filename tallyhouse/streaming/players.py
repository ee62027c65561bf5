"""Maintain player lifecycle states from streamed season records, and SCD Type 2 history from streamed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lifecycle import collect_active_periods, lifecycle_as_of
from tallyhouse.operators.scd import snapshots_to_intervals, collapse_intervals
from tallyhouse.operators.spine import latest_period
from tallyhouse.plans.league.player_history import PLAYER_HISTORY_SPEC
from tallyhouse.plans.league.player_states import PLAYER_LIFECYCLE_SPEC, PLAYER_STATES
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.raw import PLAYER_SEASONS, PLAYERS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import DeliveryMarker, Warehouse
from tallyhouse.streaming.runner import Stream

# Holds a single partition: the latest season seen.
CURRENT_STATES = TableSpec(
    name="player_state_current",
    schema=PLAYER_STATES.schema,
    key=("player_name",),
    period="current_season",
    domains=PLAYER_STATES.domains,
)
# ``is_open`` is derived at read time. Storing it would require updating old rows with every new season.
PLAYER_RUNS = TableSpec(
    name="player_class_runs",
    schema="player_name string, "
    "runs array<struct<start_season:int,end_season:int,scoring_class:string,is_active:boolean>>",
    key=("player_name",),
)


def player_state_stream(warehouse: Warehouse) -> Stream:
    """Build a stream that maintains ``player_state_current``. The state store holds careers and emits updated ones."""
    table = warehouse.table(CURRENT_STATES)

    def process_batch(batch_df: DataFrame, delivery: DeliveryMarker) -> None:
        careers_df = checkpoint(batch_df)
        (max_batch_season,) = careers_df.agg(F.max(F.array_max("career"))).first()
        if max_batch_season is None:
            return
        season = max([max_batch_season, *table.periods()])
        if season in table.periods():
            table.upsert(
                lifecycle_as_of(careers_df, PLAYER_LIFECYCLE_SPEC, season), delivery
            )
            return
        # In a new season, players absent from the batch also change state. Their first and last active seasons suffice.
        career_bounds = F.array("first_active_season", "last_active_season").alias(
            "career"
        )
        absent_df = (
            table.read()
            .join(careers_df, "player_name", "left_anti")
            .select("player_name", career_bounds)
        )
        table.replace(
            lifecycle_as_of(
                absent_df.unionByName(careers_df), PLAYER_LIFECYCLE_SPEC, season
            ),
            delivery,
            [season],
        )

    return Stream(
        warehouse,
        CURRENT_STATES.name,
        PLAYER_SEASONS,
        process_batch,
        lambda df: collect_active_periods(df, PLAYER_LIFECYCLE_SPEC),
    )


def _collect_player_snapshots(players: DataFrame) -> DataFrame:
    snapshot = F.struct("current_season", *PLAYER_HISTORY_SPEC.tracked)
    return players.groupBy("player_name").agg(
        F.collect_set(snapshot).alias("snapshots")
    )


def players_scd_stream(warehouse: Warehouse) -> Stream:
    """Build a stream that upserts the SCD intervals of each batch's players into ``player_class_runs``.

    Spark's state store holds each player's tracked attributes per season, so seasons may arrive out of order.
    """
    table = warehouse.table(PLAYER_RUNS)

    def process_batch(batch_df: DataFrame, delivery: DeliveryMarker) -> None:
        seasons_df = snapshots_to_intervals(
            batch_df.select("player_name", F.inline("snapshots")), PLAYER_HISTORY_SPEC
        )
        intervals = F.sort_array(
            F.collect_list(
                F.struct("start_season", "end_season", *PLAYER_HISTORY_SPEC.tracked)
            )
        )
        history_df = (
            collapse_intervals(seasons_df, PLAYER_HISTORY_SPEC)
            .groupBy("player_name")
            .agg(intervals.alias("runs"))
        )
        table.upsert(history_df, delivery)

    return Stream(
        warehouse, PLAYER_RUNS.name, PLAYERS, process_batch, _collect_player_snapshots
    )


def read_player_scd_intervals(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored SCD interval. ``is_open`` marks those that end in the latest season across all players."""
    exploded_df = (
        warehouse.table(PLAYER_RUNS).read().select("player_name", F.inline("runs"))
    )
    intervals_df = exploded_df.select(PLAYER_HISTORY_SPEC.interval_columns)
    return intervals_df.withColumn(
        "is_open", F.col("end_season") == latest_period(intervals_df, "end_season")
    )


def stream_player_state(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream all season records and return each player's lifecycle state in the latest season."""
    warehouse = Warehouse(spark, warehouse_dir)
    player_state_stream(warehouse).replay(source_dir)
    return warehouse.table(CURRENT_STATES).read()


def stream_players_scd(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the ``players`` snapshots season by season and return the resulting SCD Type 2 history."""
    warehouse = Warehouse(spark, warehouse_dir)
    players_scd_stream(warehouse).replay(source_dir)
    return read_player_scd_intervals(warehouse)
