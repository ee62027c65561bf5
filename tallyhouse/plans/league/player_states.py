"""The ``player_state_change`` table of lifecycle states, and its reconciliation against the ``players`` snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lifecycle import (
    LifecycleLabels,
    LifecycleSpec,
    cohort_survival,
    collect_active_periods,
    lifecycle_as_of,
    lifecycle_backfill,
    lifecycle_from_snapshots,
    lifecycle_step,
)
from tallyhouse.operators.quality import reconcile
from tallyhouse.operators.tiles import plan_tiles
from tallyhouse.sources.raw import PLAYER_SEASONS, PLAYERS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import DeliveryMarker, Warehouse

# Allowed values for season_state.
SEASON_STATE_LABELS = LifecycleLabels(
    new="New",
    continued="Continued Playing",
    returned="Returned from Retirement",
    lapsed="Retired",
    dormant="Stayed Retired",
)

PLAYER_LIFECYCLE_SPEC = LifecycleSpec(
    keys=("player_name",),
    period="season",
    labels=SEASON_STATE_LABELS,
    first_active="first_active_season",
    last_active="last_active_season",
    state="season_state",
    snapshot_period="current_season",
)

PLAYER_STATES = TableSpec(
    name="player_state_change",
    schema="player_name string, first_active_season int, last_active_season int, season_state string, "
    "current_season int",
    key=("player_name", "current_season"),
    period="current_season",
    domains={"season_state": SEASON_STATE_LABELS},
)


def build_player_states(player_seasons: DataFrame) -> DataFrame:
    """Build the ``player_state_change`` rows for every season through the one after the latest record."""
    return lifecycle_backfill(player_seasons, PLAYER_LIFECYCLE_SPEC)


def build_tiled_player_states(player_seasons: DataFrame) -> DataFrame:
    """Build the same rows as ``build_player_states``, laid out for writing and tagged with their tile."""
    tiling = plan_tiles(
        player_seasons, PLAYER_LIFECYCLE_SPEC.keys, F.col("season"), F.col("season") + 1
    )
    return lifecycle_backfill(
        player_seasons, PLAYER_LIFECYCLE_SPEC, tiling.last, tiling
    )


def seed_player_states(
    warehouse: Warehouse, player_seasons: DataFrame, season: int
) -> None:
    """Write the states for ``season`` from all records up to it, as the baseline for incremental loads."""
    active_periods = collect_active_periods(
        player_seasons.filter(F.col("season") <= season), PLAYER_LIFECYCLE_SPEC
    )
    warehouse.table(PLAYER_STATES).replace_periods(
        lifecycle_as_of(active_periods, PLAYER_LIFECYCLE_SPEC, season), [season]
    )


def load_player_states(
    warehouse: Warehouse, player_seasons: DataFrame, season: int
) -> None:
    """Write the states for ``season`` incrementally from the previous snapshot and that season's records."""
    states = warehouse.table(PLAYER_STATES)
    snapshot = lifecycle_step(
        states.read_previous(season), player_seasons, PLAYER_LIFECYCLE_SPEC, season
    )
    states.replace_periods(snapshot, [season], DeliveryMarker("season loads"))


def player_state_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``player_state_change`` for all seasons and return the stored rows."""
    states = Warehouse(spark, warehouse_dir).table(PLAYER_STATES)
    states.replace(build_tiled_player_states(PLAYER_SEASONS.read(spark, source_dir)))
    return states.read()


def player_state_season_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = 2022,
) -> DataFrame:
    """Seed ``player_state_change`` with the previous season, load ``season`` incrementally and return its snapshot."""
    warehouse = Warehouse(spark, warehouse_dir)
    player_seasons = PLAYER_SEASONS.read(spark, source_dir)
    seed_player_states(warehouse, player_seasons, season - 1)
    load_player_states(warehouse, player_seasons, season)
    return warehouse.table(PLAYER_STATES).read([season])


def player_state_from_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every ``players`` row with the lifecycle state derived from its current and previous active flags."""
    players = PLAYERS.read(spark, source_dir)
    states = lifecycle_from_snapshots(
        players, ["player_name"], "current_season", "is_active", SEASON_STATE_LABELS
    )
    return states.withColumnsRenamed(
        {
            "is_active": "t_is_active",
            "was_active": "y_is_active",
            "state": "state_change",
        }
    )


def player_state_crosscheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return states derived from the ``players`` snapshots that are missing from those built from season records."""
    snapshot_states = player_state_from_snapshots(spark, source_dir).withColumnRenamed(
        "state_change", "season_state"
    )
    record_states = build_player_states(PLAYER_SEASONS.read(spark, source_dir))
    differences = reconcile(
        snapshot_states,
        record_states,
        ["player_name", "season_state", "current_season"],
        ("derived", "built"),
    )
    return differences.filter(F.col("only_in") == "derived").drop("only_in")


def player_cohort_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active, returning and surviving (active now or later) players for each debut cohort and season."""
    return cohort_survival(
        PLAYER_SEASONS.read(spark, source_dir), PLAYER_LIFECYCLE_SPEC
    ).select(
        F.col("cohort").alias("cohort_season"),
        "season",
        F.col("members").alias("cohort_size"),
        *(
            F.col(metric).alias(f"{metric}_players")
            for metric in ("active", "returned", "surviving")
        ),
        (F.col("surviving") / F.col("members")).alias("survival_rate"),
    )
