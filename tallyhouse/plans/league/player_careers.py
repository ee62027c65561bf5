"""The ``player_careers`` table: cumulative player snapshots built from the season records.

The upstream ``players`` table has the same grain, but has missing rows and unknown labels.
This table is dense and validated, so it can replace ``players`` wherever profile columns are not needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import desc_nulls_last_order
from tallyhouse.functions.scores import Tiers, finite_or_null
from tallyhouse.operators.cumulative import (
    CumulativeSpec,
    cumulate_as_of,
    cumulate_step,
    plan_cumulative_tiles,
    tiled_cumulate_backfill,
)
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.sources.raw import PLAYER_SEASONS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Warehouse

# Scoring class thresholds on a season's points per game. Lower bounds are exclusive.
SCORING_CLASS_TIERS = Tiers(
    above=((20, "star"), (15, "good"), (10, "average")), otherwise="bad"
)

CAREER_SPEC = CumulativeSpec(
    keys=("player_name",),
    period="season",
    attributes=(),
    item_fields=("season", "gp", "pts"),
    item_order=("season",),
    score="pts",
    tiers=SCORING_CLASS_TIERS,
    items="seasons",
    tier="scoring_class",
    snapshot_period="current_season",
    newest_first=False,
)

PLAYER_CAREERS = TableSpec(
    name="player_careers",
    schema="player_name string, seasons array<struct<season:int,gp:int,pts:float>>, scoring_class string, "
    "is_active boolean, idle_seasons int, current_season int",
    key=("player_name", "current_season"),
    period="current_season",
    domains={"scoring_class": SCORING_CLASS_TIERS.labels},
)


def _deduplicate_player_seasons(records: DataFrame) -> DataFrame:
    """Keep the record with the most games for each player and season, breaking ties by highest points."""
    cleaned = records.withColumn("pts", finite_or_null(F.col("pts")))
    return deduplicate(
        cleaned, ["player_name", "season"], desc_nulls_last_order("gp", "pts")
    )


def _with_idle_seasons(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn(
        "idle_seasons", F.col("current_season") - F.element_at("seasons", -1)["season"]
    )


def seed_player_careers(warehouse: Warehouse, records: DataFrame, season: int) -> None:
    """Write the snapshot for ``season`` from all records up to it, as the baseline for incremental loads."""
    snapshot = cumulate_as_of(_deduplicate_player_seasons(records), CAREER_SPEC, season)
    warehouse.table(PLAYER_CAREERS).replace_periods(
        _with_idle_seasons(snapshot), [season]
    )


def load_player_careers(warehouse: Warehouse, records: DataFrame, season: int) -> None:
    """Write the snapshot for ``season`` incrementally from the previous snapshot and that season's records."""
    careers = warehouse.table(PLAYER_CAREERS)
    snapshot = cumulate_step(
        careers.read_previous(season),
        _deduplicate_player_seasons(records),
        CAREER_SPEC,
        season,
    )
    careers.replace_periods(_with_idle_seasons(snapshot), [season])


def player_careers_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``player_careers`` through the latest season and return the stored rows.

    Each row holds the player's seasons to date (oldest first), the scoring class of the latest season
    with known points, and the number of seasons since the player was last active.
    """
    records = PLAYER_SEASONS.read(spark, source_dir)
    careers = Warehouse(spark, warehouse_dir).table(PLAYER_CAREERS)
    tiling = plan_cumulative_tiles(records, CAREER_SPEC, F.col("season"))
    careers.replace(
        _with_idle_seasons(
            tiled_cumulate_backfill(
                _deduplicate_player_seasons(records), CAREER_SPEC, tiling
            )
        )
    )
    return careers.read()


def player_careers_season_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = 2022,
) -> DataFrame:
    """Seed ``player_careers`` with the previous season, load ``season`` incrementally and return its snapshot."""
    warehouse = Warehouse(spark, warehouse_dir)
    records = PLAYER_SEASONS.read(spark, source_dir)
    seed_player_careers(warehouse, records, season - 1)
    load_player_careers(warehouse, records, season)
    return warehouse.table(PLAYER_CAREERS).read([season])
