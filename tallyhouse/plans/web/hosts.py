"""Host traffic: the ``hosts_cumulated`` table, inactivity gaps and the traffic rollup."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import shift_period
from tallyhouse.operators.datelists import DateListSpec, daily_activity
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.rollup import LEVEL_COLUMN, multi_grain_rollup
from tallyhouse.operators.spine import find_gaps, latest_period
from tallyhouse.plans.web.datelist_tables import DateListLoader
from tallyhouse.plans.web.events import parse_hits
from tallyhouse.plans.web.user_devices import REPORT_DAY
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.raw import DEVICES, WEB_EVENTS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Warehouse

HOST_DATELIST_SPEC = DateListSpec(keys=("host",), dates="host_activity_datelist")

HOSTS = TableSpec(
    name="hosts_cumulated",
    schema="host string, host_activity_datelist array<date>, today_date date",
    key=("host", "today_date"),
    period="today_date",
)

TRAFFIC_GRAINS = {
    "host_browser": ("host", "browser_type"),
    "host": ("host",),
    "browser": ("browser_type",),
    "overall": (),
}


def host_activity(events: DataFrame) -> DataFrame:
    """Return the distinct (host, date) pairs in ``events``, including those from anonymous events."""
    return daily_activity(parse_hits(events), HOST_DATELIST_SPEC)


def hosts_loader(warehouse: Warehouse) -> DateListLoader:
    """Create the loader for ``hosts_cumulated``."""
    return DateListLoader(warehouse.table(HOSTS), HOST_DATELIST_SPEC, host_activity)


def hosts_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``hosts_cumulated`` for all days and return the stored rows."""
    loader = hosts_loader(Warehouse(spark, warehouse_dir))
    loader.rebuild(WEB_EVENTS.read(spark, source_dir))
    return loader.table.read()


def hosts_daily_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Seed ``hosts_cumulated`` with the previous day, load ``day`` incrementally and return the new snapshot."""
    loader = hosts_loader(Warehouse(spark, warehouse_dir))
    events = WEB_EVENTS.read(spark, source_dir)
    loader.seed(events, shift_period(day, -1))
    loader.load_day(events, day)
    return loader.table.read([day])


def host_silent_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the date ranges in which a previously seen host had no traffic, flagging gaps that are still open."""
    activity_df = checkpoint(host_activity(WEB_EVENTS.read(spark, source_dir)))
    gaps_df = find_gaps(
        activity_df.filter(F.isnotnull("host")),
        ["host"],
        "event_date",
        latest_period(activity_df, "event_date"),
    )
    return gaps_df.select(
        "host",
        F.col("gap_start").alias("start_date"),
        F.col("gap_end").alias("end_date"),
        (F.datediff("gap_end", "gap_start") + 1).alias("silent_days"),
        "is_open",
    )


def traffic_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate hits and distinct users by host and browser, by host, by browser and overall.

    Devices are deduplicated to their maximum ``browser_type``, so hits at every level sum to the total event count.
    """
    hit_counts_df = (
        WEB_EVENTS.read(spark, source_dir)
        .groupBy("host", "device_id", "user_id")
        .count()
    )
    browsers_df = (
        DEVICES.read(spark, source_dir)
        .groupBy("device_id")
        .agg(F.max("browser_type").alias("browser_type"))
    )
    measures = [
        F.sum("count").alias("hits"),
        F.count_distinct("user_id").alias("users"),
    ]
    rollup_df = multi_grain_rollup(
        lookup_join(hit_counts_df, browsers_df, ["device_id"], "left"),
        TRAFFIC_GRAINS,
        measures,
    )
    return rollup_df.select(LEVEL_COLUMN, "host", "browser_type", "hits", "users")
