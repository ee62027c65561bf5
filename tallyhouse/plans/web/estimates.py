"""Approximate traffic metrics from sketches, for when an exact distinct count is too expensive to shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sketches import (
    distinct_sketch,
    find_heavy_hitters,
    rolling_distinct,
    estimate_top_group_overlap,
)
from tallyhouse.plans.web.engagement import ACTIVE_WINDOWS
from tallyhouse.plans.web.user_devices import build_browser_activity
from tallyhouse.sources.raw import DEVICES, WEB_EVENTS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Warehouse

# A row with a null browser_type represents a day's anonymous and unmatched events, keeping that day in the date spine.
BROWSER_SKETCHES = TableSpec(
    name="browser_user_sketches",
    schema="browser_type string, today_date date, sketch binary",
    key=("browser_type", "today_date"),
    nullable_key=True,
)


def approx_active_users(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a distinct-user sketch per browser and day, and estimate DAU, WAU and MAU from the sketches."""
    activity = build_browser_activity(
        WEB_EVENTS.read(spark, source_dir), DEVICES.read(spark, source_dir)
    )
    browser = F.when(F.isnotnull("user_id"), F.col("browser_type")).alias(
        "browser_type"
    )
    by_browser_day = activity.groupBy(browser, F.col("event_date").alias("today_date"))
    sketches_table = Warehouse(spark, warehouse_dir).table(BROWSER_SKETCHES)
    sketches_table.replace(
        by_browser_day.agg(distinct_sketch(F.col("user_id")).alias("sketch"))
    )
    return rolling_distinct(
        sketches_table.read(), ["browser_type"], "today_date", ACTIVE_WINDOWS
    )


def approx_host_overlap(
    spark: SparkSession, source_dir: str, top: int = 20
) -> DataFrame:
    """Estimate the user union and intersection sizes for each pair of the ``top`` busiest hosts."""
    overlap = estimate_top_group_overlap(
        WEB_EVENTS.read(spark, source_dir), "host", "user_id", top
    )
    return overlap.toDF("host_a", "host_b", "combined_users", "shared_users")


def approx_heavy_hitters(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the users, devices, hosts and URLs that each account for a large share of all events, such as crawlers."""
    heavy_hitters = find_heavy_hitters(
        WEB_EVENTS.read(spark, source_dir),
        ["user_id", "device_id", "host", "url"],
        share,
    )
    return heavy_hitters.toDF("column_name", "key_value", "estimated_hits")
