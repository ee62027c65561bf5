"""Forecast each actor's mean rating for a year from their ratings in prior years.

The model predicts a year's deviation from the career mean: short careers regress toward the
global mean, and recent ratings carry more weight than older ones.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.scores import finite_or_null
from tallyhouse.operators.learning import fit_regressor, with_prediction
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.models import load_model, store_model
from tallyhouse.sources.raw import ACTOR_FILMS
from tallyhouse.sources.tables import Warehouse

MODEL_NAME = "actor_rating"
_RECENT_YEARS = 4


def build_rating_dataset(credits: DataFrame) -> DataFrame:
    """Return ``actual_rating`` and features from prior years for each rated year after an actor's first."""
    actor_window = Window.partitionBy("actorid").orderBy("year")
    prior = actor_window.rowsBetween(Window.unboundedPreceding, -1)
    recent = actor_window.rowsBetween(-_RECENT_YEARS, -1)
    return (
        credits.select(
            "actorid", "year", finite_or_null(F.col("rating")).alias("rating")
        )
        .dropna()
        .groupBy("actorid", "year")
        .agg(
            F.avg("rating").alias("actual_rating"),
            F.sum("rating").alias("total"),
            F.count("*").alias("films"),
        )
        .select(
            "actorid",
            "year",
            "actual_rating",
            F.lag("actual_rating").over(actor_window).alias("previous_rating"),
            F.sum("films").over(prior).alias("career_films"),
            (F.sum("total").over(prior) / F.sum("films").over(prior)).alias(
                "career_rating"
            ),
            (F.sum("total").over(recent) / F.sum("films").over(recent)).alias(
                "recent_rating"
            ),
        )
        .filter(F.isnotnull("previous_rating"))
    )


def _rating_features() -> list[Column]:
    career_rating = F.col("career_rating")
    uncertainty = 1 / (F.col("career_films") + 1)
    recent_deviations = [
        F.col("recent_rating") - career_rating,
        F.col("previous_rating") - career_rating,
    ]
    return [career_rating, uncertainty, career_rating * uncertainty, *recent_deviations]


def train_rating_model(warehouse: Warehouse, dataset: DataFrame) -> None:
    """Fit the model on rows from ``build_rating_dataset`` and save it."""
    deviation = F.col("actual_rating") - F.col("career_rating")
    store_model(
        warehouse, MODEL_NAME, fit_regressor(dataset, _rating_features(), deviation)
    )


def predict_ratings(warehouse: Warehouse, dataset: DataFrame) -> DataFrame:
    """Add the saved model's ``predicted_rating`` to rows from ``build_rating_dataset``."""
    scored = with_prediction(
        dataset,
        load_model(warehouse, MODEL_NAME, LinearRegressionModel),
        _rating_features(),
        "departure",
    )
    return scored.withColumn(
        "predicted_rating", F.col("career_rating") + F.col("departure")
    ).drop("departure")


def actor_rating_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2022,
) -> DataFrame:
    """Train on the years before ``year``, save the model, and return predicted and actual mean ratings for ``year``."""
    warehouse = Warehouse(spark, warehouse_dir)
    dataset = checkpoint(build_rating_dataset(ACTOR_FILMS.read(spark, source_dir)))
    train_rating_model(warehouse, dataset.filter(F.col("year") < year))
    forecast = predict_ratings(warehouse, dataset.filter(F.col("year") == year))
    return forecast.select(
        "actorid", "previous_rating", "actual_rating", "predicted_rating"
    )
