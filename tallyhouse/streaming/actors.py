"""Maintain each actor's current quality class from a stream of film credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.scores import (
    classify_tier,
    exact_score_sums,
    with_decimal_parts,
    with_rounded_mean,
)
from tallyhouse.plans.films.actors import QUALITY_CLASS_TIERS
from tallyhouse.scratch import release_staged, stage
from tallyhouse.sources.raw import ACTOR_FILMS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import DeliveryMarker, Warehouse
from tallyhouse.streaming.runner import Stream

# Every credit changes an actor's counts, but only credits in the last rated year change the class. Counts and
# classes are stored in separate tables so that a batch can write either without reading the other.
ACTOR_CREDITS = TableSpec(
    name="actor_credits",
    schema="actorid string, credits bigint, last_active_year int, last_rated_year int",
    key=("actorid",),
)
ACTOR_CLASSES = TableSpec(
    name="actor_classes",
    schema="actorid string, quality_class string",
    key=("actorid",),
    domains={"quality_class": QUALITY_CLASS_TIERS.labels},
)


def _running_totals(credits: DataFrame) -> DataFrame:
    """Aggregate credits by actor and year, plus a career rollup row per actor with a null ``scope``."""
    return (
        with_decimal_parts(
            credits.filter(~any_null(["actorid", "year"])), "rating", "rating"
        )
        .withColumn("scope", F.explode(F.array("year", F.lit(None))))
        .groupBy("actorid", "scope")
        .agg(
            F.count("*").alias("credits"),
            F.max("year").alias("last_active_year"),
            F.max(F.when(F.isnotnull("rating"), F.col("year"))).alias(
                "last_rated_year"
            ),
            exact_score_sums("rating").alias("ratings"),
        )
    )


def actor_classes_stream(warehouse: Warehouse) -> Stream:
    """Build a stream that upserts the actors in each batch. Totals live in Spark's state store, so no table is read."""
    credits_table = warehouse.table(ACTOR_CREDITS)
    classes_table = warehouse.table(ACTOR_CLASSES)

    def process_batch(batch_df: DataFrame, delivery: DeliveryMarker) -> None:
        totals_df = stage(batch_df)
        careers_df = totals_df.filter(F.isnull("scope"))
        last_rated_df = careers_df.select(
            "actorid", F.col("last_rated_year").alias("scope")
        )
        means_df = with_rounded_mean(
            totals_df.join(last_rated_df, ["actorid", "scope"]), "ratings", "mean"
        )
        classes_table.upsert(
            means_df.withColumn(
                "quality_class", classify_tier(F.col("mean"), QUALITY_CLASS_TIERS)
            ),
            delivery,
        )
        credits_table.upsert(careers_df, delivery)
        release_staged(totals_df)

    return Stream(
        warehouse, ACTOR_CLASSES.name, ACTOR_FILMS, process_batch, _running_totals
    )


def read_actor_classes(warehouse: Warehouse) -> DataFrame:
    """Return each stored actor's credit count, last active year, last rated year and quality class."""
    return (
        warehouse.table(ACTOR_CREDITS)
        .read()
        .join(warehouse.table(ACTOR_CLASSES).read(), "actorid", "left")
    )


def stream_actor_classes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream all credits, including late arrivals, and return each actor's current quality class."""
    warehouse = Warehouse(spark, warehouse_dir)
    actor_classes_stream(warehouse).replay(source_dir)
    return read_actor_classes(warehouse)
