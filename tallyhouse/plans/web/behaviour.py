"""Churn prediction and user segmentation models trained on 32-day activity bitmasks."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.bitmasks import (
    WINDOW_BITS,
    to_bit_string,
    count_bits,
    datelist_to_int,
    count_active_days,
)
from tallyhouse.functions.periods import as_date
from tallyhouse.operators.datelists import ActivityLog
from tallyhouse.operators.learning import fit_classifier, with_probability
from tallyhouse.operators.segments import cluster_bitmasks
from tallyhouse.plans.web.engagement import RECENT_TOP_BIT, build_user_activity_log
from tallyhouse.sources.models import load_model, store_model
from tallyhouse.sources.raw import WEB_EVENTS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Warehouse

CHURN_MODEL_NAME = "user_churn"
CHURN_DAYS = 7
# Active-day thresholds that determine the initial cluster assignments.
_INITIAL_SEGMENT_BOUNDS = (2, 4, 8, 16)

SEGMENT_CENTROIDS = TableSpec(
    "user_segment_patterns", "segment int, mean_bits array<double>", key=("segment",)
)


def build_churn_dataset(log: ActivityLog, weeks_back: Iterable[int]) -> DataFrame:
    """Return the activity ``mask`` and ``churned`` label of each recently active user at each cutoff date.

    ``weeks_back`` gives the cutoffs as week offsets before the last day of the log.
    """
    dates = F.col(log.spec.dates)
    cutoff = F.col("cutoff")
    cutoffs = F.array(
        *(as_date(log.last_day) - weeks * CHURN_DAYS for weeks in weeks_back)
    )
    return (
        log.datelists.withColumn("cutoff", F.explode(cutoffs))
        .filter(
            F.exists(
                dates, lambda day: F.datediff(cutoff, day).between(0, RECENT_TOP_BIT)
            )
        )
        .select(
            "user_id",
            datelist_to_int(dates, cutoff, RECENT_TOP_BIT).alias("mask"),
            (
                ~F.exists(
                    dates, lambda day: F.datediff(day, cutoff).between(1, CHURN_DAYS)
                )
            ).alias("churned"),
        )
    )


def training_week_offsets(log: ActivityLog) -> range:
    """Return the log's ``weeks_back`` offsets whose label week ends before the final holdout week begins."""
    span_days = (log.last_day - log.first_day).days if log.last_day else 0
    return range(2, max(span_days // CHURN_DAYS, 2) + 1)


def _churn_features() -> list[Column]:
    """Return log-scaled features: idle days, visits missed at the user's usual rate and active days per recency bucket."""
    mask = F.col("mask")
    idle_days = WINDOW_BITS - F.length(F.bin(mask))
    recency_buckets = (range(0, 3), range(3, 7), range(7, 14), range(14, WINDOW_BITS))
    return [
        F.log1p(idle_days),
        F.log1p(idle_days * count_bits(mask) / (WINDOW_BITS - idle_days)),
        *(
            F.log1p(count_active_days(mask, day_offsets, RECENT_TOP_BIT))
            for day_offsets in recency_buckets
        ),
    ]


def train_churn_model(warehouse: Warehouse, users: DataFrame) -> None:
    """Fit and save the churn model on ``build_churn_dataset`` rows whose label week is fully observed."""
    store_model(
        warehouse,
        CHURN_MODEL_NAME,
        fit_classifier(users, _churn_features(), F.col("churned")),
    )


def score_churn(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Add a ``churn_score`` column to ``build_churn_dataset`` rows using the saved model."""
    model = load_model(warehouse, CHURN_MODEL_NAME, LogisticRegressionModel)
    return with_probability(users, model, _churn_features(), "churn_score")


def user_churn_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and save a model on all weeks but the last, then score each user's churn risk for that week."""
    warehouse = Warehouse(spark, warehouse_dir)
    log = build_user_activity_log(WEB_EVENTS.read(spark, source_dir))
    train_churn_model(warehouse, build_churn_dataset(log, training_week_offsets(log)))
    return score_churn(warehouse, build_churn_dataset(log, weeks_back=[1])).drop("mask")


def user_activity_segments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster users active in the last 32 days into five segments by activity bitmask, and save the centroids."""
    log = build_user_activity_log(WEB_EVENTS.read(spark, source_dir))
    dates = F.col(log.spec.dates)
    today = as_date(log.last_day)
    mask = F.col("mask")
    users = log.datelists.filter(F.datediff(today, dates[0]) < WINDOW_BITS).select(
        "user_id", datelist_to_int(dates, today, RECENT_TOP_BIT).alias("mask")
    )
    initial_segment = sum(
        (count_bits(mask) >= bound).cast("int") for bound in _INITIAL_SEGMENT_BOUNDS
    )
    segmented, centroids = cluster_bitmasks(
        users, "mask", segments=len(_INITIAL_SEGMENT_BOUNDS) + 1, start=initial_segment
    )

    arrow_centroids = pa.table(
        {"segment": list(centroids), "mean_bits": list(centroids.values())}
    )
    centroids_table = Warehouse(spark, warehouse_dir).table(SEGMENT_CENTROIDS)
    centroids_table.replace(
        spark.createDataFrame(arrow_centroids, SEGMENT_CENTROIDS.schema)
    )
    return segmented.select(
        "user_id", to_bit_string(mask).alias("activity_bits"), "segment", "distance"
    )
