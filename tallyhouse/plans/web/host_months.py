"""The ``host_monthly_activity`` table: one row per host and month, with arrays of daily hit and visitor counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import shift_period
from tallyhouse.plans.web.events import events_within, parse_hits
from tallyhouse.plans.web.user_devices import REPORT_DAY
from tallyhouse.sources.raw import WEB_EVENTS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Warehouse

HOST_MONTHS = TableSpec(
    name="host_monthly_activity",
    schema="host string, month_start date, hit_array array<bigint>, unique_visitors_array array<bigint>",
    key=("host", "month_start"),
    period="month_start",
)


def _aggregate_daily_traffic(events: DataFrame) -> DataFrame:
    return (
        parse_hits(events)
        .filter(F.isnotnull("host"))
        .groupBy("host", "event_date")
        .agg(F.count("*").alias("hits"), F.count_distinct("user_id").alias("visitors"))
    )


def _pack_months(daily_traffic: DataFrame) -> DataFrame:
    """Aggregate daily rows into one row of metric arrays per host and month, filling missing days with 0."""

    def build_daily_array(metric: str) -> Column:
        days = F.sequence("month_start", F.last_day("month_start"))
        return F.transform(
            days,
            lambda day: F.coalesce(F.try_element_at("by_day", day)[metric], F.lit(0)),
        )

    map_entry = F.struct("event_date", F.struct("hits", "visitors"))
    return (
        daily_traffic.groupBy(
            "host", F.trunc("event_date", "month").alias("month_start")
        )
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_day"))
        .withColumns(
            {
                "hit_array": build_daily_array("hits"),
                "unique_visitors_array": build_daily_array("visitors"),
            }
        )
    )


def _unpack_months(monthly_traffic: DataFrame) -> DataFrame:
    """Explode monthly arrays into one row per host and day with traffic. The inverse of ``_pack_months``."""
    exploded = monthly_traffic.select(
        "*", F.posexplode("hit_array").alias("offset", "hits")
    ).filter(F.col("hits") > 0)
    visitors = F.col("unique_visitors_array")[F.col("offset")].alias("visitors")
    return exploded.select(
        "host",
        F.date_add("month_start", "offset").alias("event_date"),
        "hits",
        visitors,
    )


def load_host_month_day(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    """Recompute the elements for ``day`` in the stored monthly arrays. Days can be loaded in any order."""
    table = warehouse.table(HOST_MONTHS)
    month_start = day.replace(day=1)
    other_days = _unpack_months(table.read([month_start])).filter(
        F.col("event_date") != day
    )
    daily_traffic = other_days.unionByName(
        _aggregate_daily_traffic(events_within(events, day, day))
    )
    table.replace_periods(_pack_months(daily_traffic), [month_start])


def host_monthly_activity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``host_monthly_activity`` for all months and return the stored rows."""
    table = Warehouse(spark, warehouse_dir).table(HOST_MONTHS)
    table.replace(
        _pack_months(_aggregate_daily_traffic(WEB_EVENTS.read(spark, source_dir)))
    )
    return table.read()


def host_monthly_daily_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Backfill ``host_monthly_activity`` through the previous day, load ``day`` and return the stored rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = WEB_EVENTS.read(spark, source_dir)
    table = warehouse.table(HOST_MONTHS)
    table.replace(
        _pack_months(
            _aggregate_daily_traffic(
                events_within(events, last_day=shift_period(day, -1))
            )
        )
    )
    load_host_month_day(warehouse, events, day)
    return table.read()
