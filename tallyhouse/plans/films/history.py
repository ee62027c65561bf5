"""SCD Type 2 history of each actor's quality class and activity, and related reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.operators.cumulative import cumulate_spans
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quality import diff_by_key
from tallyhouse.operators.scd import (
    HistorySpec,
    collapse_intervals,
    flag_changes,
    point_in_time_join,
    scd2_step,
)
from tallyhouse.operators.spine import latest_period
from tallyhouse.plans.films.actors import (
    ACTORS,
    FILMOGRAPHY_SPEC,
    QUALITY_CLASS_TIERS,
    is_loaded_since,
    seed_actors,
)
from tallyhouse.scratch import stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import ACTOR_FILMS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Warehouse

ACTOR_HISTORY_SPEC = HistorySpec(
    keys=("actorid",),
    period="current_year",
    tracked=("quality_class", "is_active"),
    start="start_date",
    end="end_date",
    attributes=("actor",),
)

# Each partition holds the full history as of its year, so a yearly merge never overwrites its own input.
ACTORS_HISTORY = TableSpec(
    name="actors_history_scd",
    schema="actorid string, actor string, quality_class string, is_active boolean, "
    "start_date int, end_date int, current_year int",
    key=("actorid", "start_date"),
    period="current_year",
    domains={"quality_class": QUALITY_CLASS_TIERS.labels},
)


def build_actor_history(credits: DataFrame, year: int | None = None) -> DataFrame:
    """Build the history as of ``year`` (default: latest credit year) without film arrays or a row per inactive year."""
    as_of = latest_period(credits, "year") if year is None else year
    spans = cumulate_spans(credits, FILMOGRAPHY_SPEC, as_of).withColumnsRenamed(
        {"first": "start_date", "last": "end_date"}
    )
    return collapse_intervals(spans, ACTOR_HISTORY_SPEC).withColumn(
        "current_year", F.lit(as_of)
    )


def advance_actor_history(warehouse: Warehouse, year: int) -> None:
    """Merge the stored ``actors`` snapshot for ``year`` into the previous history and write the result."""
    history = warehouse.table(ACTORS_HISTORY)
    snapshot = warehouse.table(ACTORS).read_snapshot(year)
    merged = scd2_step(history.read_previous(year), snapshot, ACTOR_HISTORY_SPEC, year)
    # Repartition by actor, or the key check's shuffle would spread an actor's intervals across partitions.
    # Co-located intervals compress well, and skew is bounded by the number of years.
    history.replace_periods(merged.repartition(*ACTOR_HISTORY_SPEC.keys), [year])


def restate_actor_history(
    warehouse: Warehouse, credits: DataFrame, year: int, loaded_since: date
) -> DataFrame:
    """Recompute the history as of ``year`` for actors with credits loaded on or after ``loaded_since``.

    Returns the intervals that were inserted, updated or deleted. Rows for other actors are unchanged.
    """
    history = warehouse.table(ACTORS_HISTORY)
    stored = history.read_snapshot(year)
    credits = credits.filter(F.col("year") <= year)
    affected_ids = stage(
        credits.filter(is_loaded_since(loaded_since)).select("actorid").distinct()
    )
    restated = stage(
        build_actor_history(
            lookup_join(credits, affected_ids, ["actorid"], "left_semi"), year
        )
    )
    history.replace_periods(
        stored.join(affected_ids, "actorid", "left_anti").unionByName(restated), [year]
    )
    outdated = stored.join(affected_ids, "actorid", "left_semi")
    return diff_by_key(
        outdated,
        restated,
        ACTORS_HISTORY.key,
        ["end_date", *ACTOR_HISTORY_SPEC.tracked],
    )


def actors_scd_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``actors_history_scd`` as of the latest year and return the stored rows."""
    history = Warehouse(spark, warehouse_dir).table(ACTORS_HISTORY)
    history.replace(build_actor_history(ACTOR_FILMS.read(spark, source_dir)))
    return history.read()


def actors_scd_increment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2022,
) -> DataFrame:
    """Merge the snapshot for ``year`` into the previous year's history and return the intervals, oldest first."""
    warehouse = Warehouse(spark, warehouse_dir)
    credits = ACTOR_FILMS.read(spark, source_dir)
    history = warehouse.table(ACTORS_HISTORY)
    run_concurrently(
        spark,
        lambda: history.replace_periods(
            build_actor_history(credits, year - 1), [year - 1]
        ),
        lambda: seed_actors(warehouse, credits, year),
    )
    advance_actor_history(warehouse, year)
    return history.read([year]).orderBy("start_date", "actorid")


def actors_scd_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2021,
) -> DataFrame:
    """Write the history as known at the end of ``year``, restate it with late-arriving data and return the changes."""
    warehouse = Warehouse(spark, warehouse_dir)
    credits = ACTOR_FILMS.read(spark, source_dir)
    cutoff = date(year + 1, 1, 1)
    on_time_credits = credits.filter(~is_loaded_since(cutoff))
    warehouse.table(ACTORS_HISTORY).replace_periods(
        build_actor_history(on_time_credits, year), [year]
    )
    return restate_actor_history(warehouse, credits, year, loaded_since=cutoff)


def credits_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each credit to its actor's state as of the year before the film."""
    credits = ACTOR_FILMS.read(spark, source_dir)
    valid_credits = credits.select("actorid", "filmid", "year").filter(
        ~any_null(["actorid", "year"])
    )
    return point_in_time_join(
        valid_credits,
        build_actor_history(credits),
        ACTOR_HISTORY_SPEC,
        at=F.col("year") - 1,
    ).select(
        *valid_credits.columns,
        F.col("quality_class").alias("prior_class"),
        F.col("is_active").alias("prior_active"),
        F.col("start_date").alias("state_since"),
    )


def quality_class_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the actor count for each year and quality class transition, with its share of the source class."""
    credits = ACTOR_FILMS.read(spark, source_dir)
    spans = cumulate_spans(
        credits, FILMOGRAPHY_SPEC, through=latest_period(credits, "year")
    )
    from_class_window = Window.partitionBy("current_year", "from_class")
    # Every year in a span has the same transition, so pre-aggregate identical spans before exploding them into years.
    return (
        flag_changes(
            spans.withColumnRenamed("first", "current_year"), ACTOR_HISTORY_SPEC
        )
        .filter(F.isnotnull("previous_is_active"))
        .withColumnsRenamed(
            {"previous_quality_class": "from_class", "quality_class": "to_class"}
        )
        .groupBy("current_year", "last", "from_class", "to_class")
        .count()
        .withColumn("current_year", F.explode(F.sequence("current_year", "last")))
        .groupBy("current_year", "from_class", "to_class")
        .agg(F.sum("count").alias("actors"))
        .withColumn("share", F.col("actors") / F.sum("actors").over(from_class_window))
    )
