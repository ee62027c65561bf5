"""Actor career summaries and actor name conflict reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.scores import finite_or_null
from tallyhouse.operators.dedup import find_duplicates
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import stage
from tallyhouse.sources.raw import ACTOR_FILMS


def actor_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each actor's active year range, comeback count, vote-weighted rating and top-rated film."""
    rating = finite_or_null(F.col("rating")).cast("double")
    weight = F.when(rating.isNotNull() & (F.col("votes") > 0), F.col("votes"))
    careers = (
        ACTOR_FILMS.read(spark, source_dir)
        .filter(~any_null(["actorid", "year"]))
        .groupBy("actorid")
        .agg(
            F.collect_set("year").alias("years"),
            F.count("*").alias("credits"),
            (F.sum(rating * weight) / F.sum(weight)).alias("weighted_rating"),
            F.max(F.when(rating.isNotNull(), F.struct(rating, "votes", "filmid")))[
                "filmid"
            ].alias("best_filmid"),
        )
    )
    streak_start_years = F.array_except(
        "years", F.transform("years", lambda year: year + 1)
    )
    return careers.select(
        "actorid",
        F.array_min("years").alias("first_year"),
        F.array_max("years").alias("last_year"),
        F.size("years").alias("active_years"),
        (F.size(streak_start_years) - 1).alias("comebacks"),
        "credits",
        "weighted_rating",
        "best_filmid",
    )


def actor_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find actor ids with multiple names and names with multiple ids, which would break a history keyed by name."""
    aliases = stage(
        ACTOR_FILMS.read(spark, source_dir)
        .filter(~any_null(["actorid", "actor"]))
        .groupBy("actorid", "actor")
        .agg(F.collect_set("year").alias("years"))
    )
    multi_name_ids = find_duplicates(aliases, ["actorid"]).toDF(
        "actorid", "names_for_id"
    )
    multi_id_names = find_duplicates(aliases, ["actor"]).toDF("actor", "ids_for_name")
    conflict_years = (
        find_duplicates(
            aliases.select("actorid", F.explode("years").alias("year")),
            ["actorid", "year"],
        )
        .groupBy("actorid")
        .agg(F.collect_list("year").alias("clashes"))
    )
    return (
        aliases.transform(
            lookup_join,
            multi_name_ids.join(conflict_years, "actorid", "left"),
            ["actorid"],
            "left",
        )
        .transform(lookup_join, multi_id_names, ["actor"], "left")
        .filter(F.isnotnull("names_for_id") | F.isnotnull("ids_for_name"))
        .fillna(1, ["names_for_id", "ids_for_name"])
        .withColumn(
            "clashing_years",
            F.zeroifnull(F.array_size(F.array_intersect("years", "clashes"))).cast(
                "long"
            ),
        )
        .select("actorid", "actor", "names_for_id", "ids_for_name", "clashing_years")
    )
