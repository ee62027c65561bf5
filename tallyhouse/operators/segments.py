"""K-means clustering of activity bitmasks.

Spark ML does not accept initial cluster assignments, and its random initialization depends on partitioning.
Refining a given assignment is deterministic and never increases its cost. Identical masks are deduplicated
and weighted by count, and each iteration collects only one count per segment and bit to the driver.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bitmasks import WINDOW_BITS
from tallyhouse.scratch import checkpoint

# Maps each segment to the fraction of its members with each bit set, most significant bit first.
Centroids = dict[int, np.ndarray]


def _set_bit_positions(mask: Column) -> Column:
    positions = F.sequence(F.lit(0), F.lit(WINDOW_BITS - 1))
    return F.filter(
        positions, lambda position: F.getbit(mask, WINDOW_BITS - 1 - position) == 1
    )


def _squared_distance(centroid: np.ndarray) -> Column:
    """Compute the squared distance to ``centroid`` as that of an all-zero mask plus a correction per set bit."""
    corrections = F.lit(1 - 2 * centroid)
    return F.aggregate(
        "_positions",
        F.lit(float(centroid @ centroid)),
        lambda acc, position: acc + corrections[position],
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's squared distance (``away``) and ``label``."""
    candidates = (
        F.struct(_squared_distance(centroid).alias("away"), F.lit(label).alias("label"))
        for label, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))


def _reseed_empty_clusters(
    mask_counts: DataFrame, centroids: Centroids, segments: int
) -> Centroids:
    """Reinitialize empty clusters from the masks with the largest weighted squared distance to their nearest centroid."""
    empty_labels = [label for label in range(segments) if label not in centroids]
    if not empty_labels:
        return centroids
    seed_rows = mask_counts.orderBy(
        F.desc(_nearest_centroid(centroids)["away"] * F.col("count")), "_positions"
    ).take(len(empty_labels))
    return centroids | {
        label: np.isin(range(WINDOW_BITS), row["_positions"]) * 1.0
        for label, row in zip(empty_labels, seed_rows)
    }


def _compute_centroids_and_cost(
    mask_counts: DataFrame, segment: Column
) -> tuple[Centroids, float]:
    """Return the centroids and the sum of squared distances. An extra sentinel position counts each segment's members."""
    bit_counts_df = (
        mask_counts.withColumn("segment", segment)
        .withColumn("position", F.explode(F.array_append("_positions", WINDOW_BITS)))
        .groupBy("segment", "position")
        .agg(F.sum("count"))
    )
    counts = defaultdict(lambda: np.zeros(WINDOW_BITS + 1))
    for label, position, member_count in sorted(bit_counts_df.collect()):
        counts[label][position] = member_count
    centroids = {
        label: bit_counts[:-1] / bit_counts[-1] for label, bit_counts in counts.items()
    }
    return centroids, sum(
        counts[label][:-1] @ (1 - centroid) for label, centroid in centroids.items()
    )


def cluster_bitmasks(
    df: DataFrame,
    mask_col: str,
    segments: int,
    start: Column,
    max_iterations: int = 20,
    tolerance: float = 0.005,
) -> tuple[DataFrame, Centroids]:
    """Return ``df`` with each row's ``segment`` and squared ``distance`` to its centroid, along with the centroids.

    ``start`` derives an initial label less than ``segments`` from the mask. Labels are refined until the
    relative decrease in cost is at most ``tolerance``, for up to ``max_iterations`` iterations.
    """
    positions = _set_bit_positions(F.col(mask_col))
    mask_counts = checkpoint(
        df.groupBy(mask_col).count().withColumn("_positions", positions)
    )
    segment = start
    centroids, cost = _compute_centroids_and_cost(mask_counts, segment)
    for _ in range(max_iterations if cost else 0):
        segment = _nearest_centroid(
            _reseed_empty_clusters(mask_counts, centroids, segments)
        )["label"]
        previous_cost = cost
        centroids, cost = _compute_centroids_and_cost(mask_counts, segment)
        if cost >= previous_cost * (1 - tolerance):
            break
    distances = (
        F.when(F.col("segment") == label, _squared_distance(centroid))
        for label, centroid in centroids.items()
    )
    segmented_df = df.withColumn("_positions", positions).withColumn("segment", segment)
    return (
        segmented_df.withColumn("distance", F.coalesce(*distances, F.lit(0.0))).drop(
            "_positions"
        ),
        centroids,
    )
