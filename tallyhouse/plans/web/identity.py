"""Identity resolution: cluster users who share devices and are likely the same person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.graph.components import connected_components
from tallyhouse.sources.raw import WEB_EVENTS


def user_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster users linked transitively by shared devices. The cluster ID is the numerically smallest user ID."""
    edges_df = (
        WEB_EVENTS.read(spark, source_dir)
        .select("user_id", "device_id")
        .toDF("node", "group")
    )
    return connected_components(edges_df).select(
        F.col("node").cast("string").alias("user_id"),
        F.col("component").cast("string").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
    )
