"""The cumulative ``actors`` table: yearly snapshots of each actor's films to date, quality class and activity."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.scores import Tiers
from tallyhouse.operators.cumulative import (
    CumulativeSpec,
    cumulate_as_of,
    cumulate_backfill,
    cumulate_step,
    period_rollup,
    plan_cumulative_tiles,
    tiled_cumulate_backfill,
)
from tallyhouse.operators.joins import build_key_filter, lookup_join
from tallyhouse.operators.tiles import plan_partitions
from tallyhouse.scratch import stage
from tallyhouse.sources.raw import ACTOR_FILMS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import DeliveryMarker, Warehouse

# Quality class by a year's mean rating. The thresholds are exclusive lower bounds.
QUALITY_CLASS_TIERS = Tiers(
    above=((8, "star"), (7, "good"), (6, "average")), otherwise="bad"
)

FILMOGRAPHY_SPEC = CumulativeSpec(
    keys=("actorid",),
    period="year",
    attributes=("actor",),
    item_fields=("film", "votes", "rating", "filmid"),
    item_order=("filmid", "film", "votes", "rating"),
    score="rating",
    tiers=QUALITY_CLASS_TIERS,
    items="films",
    tier="quality_class",
    snapshot_period="current_year",
)

ACTORS = TableSpec(
    name="actors",
    schema="actorid string, actor string, films array<struct<film:string,votes:int,rating:float,filmid:string>>, "
    "quality_class string, is_active boolean, current_year int",
    key=("actorid", "current_year"),
    period="current_year",
    domains={"quality_class": QUALITY_CLASS_TIERS.labels},
    # Skip dictionary encoding: films repeat across years, but each file holds one year and would rebuild the dictionary.
    plain_columns=(
        "actorid",
        "actor",
        *(f"films.list.element.{name}" for name in ("film", "votes", "filmid")),
    ),
)
# The snapshots do not record each film's year, so a refresh needs the underlying credits.
CREDITS = TableSpec(name="film_credits", schema=ACTOR_FILMS.schema)
# Marks snapshots that contain data not present in ``CREDITS``.
_YEARLY_LOAD_MARKER = DeliveryMarker("yearly loads")


def is_loaded_since(cutoff: date) -> Column:
    """Return whether a credit was loaded on or after ``cutoff``. A null load date counts as before any cutoff."""
    return (F.col("loaded_on") >= cutoff).eqNullSafe(True)


def build_actor_snapshots(credits: DataFrame) -> DataFrame:
    """Build the ``actors`` rows for every year through the year after the latest credit."""
    return cumulate_backfill(credits, FILMOGRAPHY_SPEC)


def build_tiled_actor_snapshots(
    credits: DataFrame,
    end_year: int | None = None,
    spec: CumulativeSpec = FILMOGRAPHY_SPEC,
) -> DataFrame:
    """Build the rows of ``build_actor_snapshots``, optionally up to ``end_year``, partitioned by a tile column for writing."""
    last_year = F.col("year") + 1 if end_year is None else F.lit(end_year)
    return tiled_cumulate_backfill(
        credits, spec, plan_cumulative_tiles(credits, spec, last_year)
    )


def seed_actors(warehouse: Warehouse, credits: DataFrame, year: int) -> None:
    """Write the snapshot for ``year`` from all credits up to that year, as the baseline for incremental loads."""
    snapshot = cumulate_as_of(
        credits, FILMOGRAPHY_SPEC, year, plan_partitions(credits, FILMOGRAPHY_SPEC.keys)
    )
    warehouse.table(ACTORS).replace_periods(snapshot, [year], _YEARLY_LOAD_MARKER)


def load_actors(warehouse: Warehouse, credits: DataFrame, year: int) -> None:
    """Incrementally load the snapshot for ``year`` from the previous stored snapshot and that year's credits."""
    actors = warehouse.table(ACTORS)
    actors.replace_periods(
        cumulate_step(actors.read_previous(year), credits, FILMOGRAPHY_SPEC, year),
        [year],
        _YEARLY_LOAD_MARKER,
    )


def repair_actors(
    warehouse: Warehouse, credits: DataFrame, loaded_since: date
) -> DataFrame:
    """Apply late-arriving credits, loaded on or after ``loaded_since``, to the stored snapshots.

    Only affected actors are rebuilt, and rows are upserted only from the year of each actor's earliest
    late credit onward. Returns the upserted rows with their ``change`` type.
    """
    actors = warehouse.table(ACTORS)
    year = F.col("year")
    is_late = is_loaded_since(loaded_since)
    last_year = actors.last_period()
    first_year = actors.periods()[0]
    credits = credits.filter(F.isnotnull("actorid") & (year <= last_year))
    affected_actors = stage(credits.filter(is_late).select("actorid").distinct())
    affected_credits = stage(
        lookup_join(
            build_key_filter(affected_actors, "actorid")(credits),
            affected_actors,
            ["actorid"],
            "left_semi",
        )
    )
    # As attributes, these flags are forward-filled from the first year with a matching credit.
    flags = {"has_late": F.when(is_late, True), "has_earlier": F.when(~is_late, True)}
    flagged_spec = replace(
        FILMOGRAPHY_SPEC, attributes=(*FILMOGRAPHY_SPEC.attributes, *flags)
    )
    updates_df = build_tiled_actor_snapshots(
        affected_credits.withColumns(flags), last_year, flagged_spec
    ).filter("has_late")
    if not credits.filter(~is_late & (year < first_year)).isEmpty():
        # The table was seeded mid-history, so an earlier snapshot would contain only the affected actors.
        updates_df = updates_df.filter(F.col("current_year") >= first_year)
    actors.upsert(updates_df, _YEARLY_LOAD_MARKER)
    return updates_df.select(
        *ACTORS.columns,
        F.when(F.col("has_earlier"), "update").otherwise("insert").alias("change"),
    )


def actor_year_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per actor and active year, with that year's films, mean rating and quality class."""
    yearly_df = period_rollup(ACTOR_FILMS.read(spark, source_dir), FILMOGRAPHY_SPEC)
    return yearly_df.withColumnsRenamed(
        {"mean_score": "avg_rating", "quality_class": "year_class"}
    )


def actors_cumulative_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``actors`` for all years and return the stored rows."""
    actors = Warehouse(spark, warehouse_dir).table(ACTORS)
    actors.replace(build_tiled_actor_snapshots(ACTOR_FILMS.read(spark, source_dir)))
    return actors.read()


def actors_yearly_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2022,
) -> DataFrame:
    """Seed ``actors`` with the previous year, incrementally load ``year`` and return the new snapshot."""
    warehouse = Warehouse(spark, warehouse_dir)
    credits = ACTOR_FILMS.read(spark, source_dir)
    seed_actors(warehouse, credits, year - 1)
    load_actors(warehouse, credits, year)
    return warehouse.table(ACTORS).read([year])


def actors_late_repair(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2021,
) -> DataFrame:
    """Write ``actors`` as of the end of ``year``, apply late-arriving credits and return the changed rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    credits = ACTOR_FILMS.read(spark, source_dir)
    cutoff = date(year + 1, 1, 1)
    on_time_credits = credits.filter(~is_loaded_since(cutoff))
    warehouse.table(ACTORS).replace(
        build_tiled_actor_snapshots(on_time_credits, year), periods=[year]
    )
    return repair_actors(warehouse, credits, cutoff)
