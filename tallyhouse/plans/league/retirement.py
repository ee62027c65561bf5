"""Retirement model that predicts which active players will not play in the next season."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.scores import finite_or_null
from tallyhouse.operators.learning import fit_classifier, with_probability
from tallyhouse.operators.spine import latest_period
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.models import load_model, store_model
from tallyhouse.sources.raw import PLAYER_SEASONS
from tallyhouse.sources.tables import Warehouse

MODEL_NAME = "player_retirement"
# Features are centred on these baselines, so a missing value is treated as a typical one.
_TYPICAL_AGE = 27
_TYPICAL_GAMES = 50
_TYPICAL_POINTS = 7


def build_retirement_dataset(player_seasons_df: DataFrame) -> DataFrame:
    """Return one row per player and active season, with its stats, career-to-date features and ``retired`` label."""
    career_window = Window.partitionBy("player_name").orderBy("season")
    season = F.col("season")
    return (
        player_seasons_df.filter(~any_null(["player_name", "season"]))
        .groupBy("player_name", "season")
        .agg(
            F.max("age").alias("age"),
            F.max("gp").alias("gp"),
            F.max(finite_or_null(F.col("pts"))).alias("pts"),
        )
        .withColumns(
            {
                "seasons_played": F.row_number().over(career_window),
                "is_comeback": F.lag(season).over(career_window) < season - 1,
                "retired": ~F.lead(season).over(career_window).eqNullSafe(season + 1),
            }
        )
    )


def _retirement_features() -> list[Column]:
    centred_age = F.col("age").cast("double") - _TYPICAL_AGE
    return [
        centred_age,
        F.greatest(centred_age, F.lit(0.0)),
        F.col("gp") / _TYPICAL_GAMES - 1,
        F.log((F.col("pts") + 1) / (_TYPICAL_POINTS + 1)),
        F.log("seasons_played"),
        F.col("is_comeback"),
    ]


def train_retirement_model(warehouse: Warehouse, training_df: DataFrame) -> None:
    """Fit and save the model, using rows from ``build_retirement_dataset`` whose next season is known."""
    store_model(
        warehouse,
        MODEL_NAME,
        fit_classifier(training_df, _retirement_features(), F.col("retired")),
    )


def score_retirement(warehouse: Warehouse, seasons_df: DataFrame) -> DataFrame:
    """Add the saved model's ``retirement_score`` to rows from ``build_retirement_dataset``."""
    model = load_model(warehouse, MODEL_NAME, LogisticRegressionModel)
    return with_probability(
        seasons_df, model, _retirement_features(), "retirement_score"
    )


def player_retirement_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and save the model with the latest season held out, then score each player's risk of missing it."""
    warehouse = Warehouse(spark, warehouse_dir)
    seasons_df = checkpoint(
        build_retirement_dataset(PLAYER_SEASONS.read(spark, source_dir))
    )
    holdout_season = latest_period(seasons_df, "season") - 1
    train_retirement_model(
        warehouse, seasons_df.filter(F.col("season") < holdout_season)
    )
    predictions_df = score_retirement(
        warehouse, seasons_df.filter(F.col("season") == holdout_season)
    )
    return predictions_df.select("player_name", "retired", "retirement_score")
