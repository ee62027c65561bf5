"""The ``user_devices_cumulated`` table: the days on which each user was active on each browser."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.bitmasks import to_bit_string, count_bits, datelist_to_int
from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.periods import shift_period
from tallyhouse.functions.timestamps import parse_date_prefix
from tallyhouse.operators.datelists import (
    DateListSpec,
    build_activity_log,
    activity_matrix,
    daily_activity,
)
from tallyhouse.plans.web.datelist_tables import DateListLoader
from tallyhouse.plans.web.events import parse_hits, with_text_user_id
from tallyhouse.sources.raw import DEVICES, WEB_EVENTS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Warehouse

REPORT_DAY = date(2023, 1, 10)
# The snapshot date has weight 2**32, so it is included in the integer but not in the 32-character bit string.
DATELIST_TOP_BIT = 32

USER_BROWSER_DATELIST_SPEC = DateListSpec(
    keys=("user_id", "browser_type"), dates="device_activity_datelist"
)

USER_DEVICES = TableSpec(
    name="user_devices_cumulated",
    schema="user_id string, device_activity_datelist array<date>, today_date date, browser_type string",
    key=("user_id", "today_date", "browser_type"),
    period="today_date",
)


def build_browser_activity(events_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Convert events to (user, browser, date) rows. A device mapped to two browsers counts for both."""
    return with_text_user_id(
        daily_activity(
            parse_hits(events_df),
            USER_BROWSER_DATELIST_SPEC,
            lookup=devices_df,
            on=["device_id"],
        )
    )


def user_devices_loader(warehouse: Warehouse, devices_df: DataFrame) -> DateListLoader:
    """Create the loader for ``user_devices_cumulated``."""
    return DateListLoader(
        warehouse.table(USER_DEVICES),
        USER_BROWSER_DATELIST_SPEC,
        lambda events_df: build_browser_activity(events_df, devices_df),
    )


def _get_loader_and_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> tuple[DateListLoader, DataFrame]:
    loader = user_devices_loader(
        Warehouse(spark, warehouse_dir), DEVICES.read(spark, source_dir)
    )
    return loader, WEB_EVENTS.read(spark, source_dir)


def _latest_event_date(events_df: DataFrame) -> date | None:
    return parse_hits(events_df).agg(F.max("event_date")).first()[0]


def user_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct dates on which each user was active on each browser."""
    activity_df = build_browser_activity(
        WEB_EVENTS.read(spark, source_dir), DEVICES.read(spark, source_dir)
    )
    return (
        activity_df.filter(~any_null(USER_BROWSER_DATELIST_SPEC.keys))
        .distinct()
        .withColumnRenamed("event_date", "activity_date")
    )


def user_devices_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``user_devices_cumulated`` for all days and return the stored rows."""
    loader, events_df = _get_loader_and_events(spark, source_dir, warehouse_dir)
    loader.rebuild(events_df)
    return loader.table.read()


def user_devices_daily_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Seed ``user_devices_cumulated`` with the previous day, load ``day`` incrementally and return the new snapshot."""
    loader, events_df = _get_loader_and_events(spark, source_dir, warehouse_dir)
    loader.seed(events_df, shift_period(day, -1))
    loader.load_day(events_df, day)
    return loader.table.read([day])


def user_devices_catch_up(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days_behind: int = 7,
    stop_after: int = 3,
) -> DataFrame:
    """Seed the table ``days_behind`` days in the past, catch up in two runs and return the new snapshots."""
    loader, events_df = _get_loader_and_events(spark, source_dir, warehouse_dir)
    latest_date = _latest_event_date(events_df)
    if latest_date is None:
        return USER_DEVICES.empty(spark)
    loader.seed(events_df, shift_period(latest_date, -days_behind))
    loader.catch_up(events_df, latest_date, max_days=stop_after)
    loader.catch_up(events_df, latest_date)
    return loader.table.read(
        shift_period(latest_date, -days_ago) for days_ago in range(days_behind)
    )


def user_devices_late_repair(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the table from on-time events, merge in the late-arriving ones and return the changed rows."""
    loader, events_df = _get_loader_and_events(spark, source_dir, warehouse_dir)
    latest_date = _latest_event_date(events_df)
    if latest_date is None:
        return USER_DEVICES.empty(spark).withColumn(
            "change", F.lit(None).cast("string")
        )
    is_late = (
        F.col("received_at").cast("date") > parse_date_prefix(F.col("event_time"))
    ).eqNullSafe(True)
    loader.rebuild(events_df.filter(~is_late), through=latest_date)
    return loader.repair(events_df.filter(is_late))


def user_devices_datelist_int(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Encode the date lists in the snapshot for ``day`` as bitmasks, seeding the snapshot first if it is missing."""
    loader, events_df = _get_loader_and_events(spark, source_dir, warehouse_dir)
    if day not in loader.table.periods():
        loader.seed(events_df, day)
    bitmask = datelist_to_int(
        F.col(USER_BROWSER_DATELIST_SPEC.dates), F.col("today_date"), DATELIST_TOP_BIT
    )
    encoded_df = loader.table.read([day]).withColumn("datelist_int", bitmask)
    return encoded_df.select(
        *USER_BROWSER_DATELIST_SPEC.keys,
        "today_date",
        USER_BROWSER_DATELIST_SPEC.dates,
        to_bit_string(F.col("datelist_int")).alias("datelist_int_binary"),
        count_bits(F.col("datelist_int")).cast("long").alias("cnt_active_dates"),
        "datelist_int",
    )


def user_activity_matrix(
    spark: SparkSession, source_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the bit weight of every calendar day per user and browser. Each pair's weights sum to its bitmask."""
    activity_df = build_browser_activity(
        WEB_EVENTS.read(spark, source_dir), DEVICES.read(spark, source_dir)
    )
    matrix_df = activity_matrix(
        build_activity_log(activity_df, USER_BROWSER_DATELIST_SPEC),
        day,
        DATELIST_TOP_BIT,
    )
    return matrix_df.withColumnRenamed("weight", "placeholder_int_value")
