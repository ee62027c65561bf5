"""Maintain user and host activity date lists from a stream of page hits.

Adding a date is idempotent, so replayed batches need no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import date_range, shift_period
from tallyhouse.operators.datelists import (
    build_activity_log,
    changed_datelists,
    collect_datelists,
    tiled_datelist_backfill,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.web.events import parse_hits
from tallyhouse.plans.web.hosts import HOST_DATELIST_SPEC, HOSTS, host_activity
from tallyhouse.plans.web.user_devices import USER_BROWSER_DATELIST_SPEC
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.raw import DEVICES, WEB_EVENTS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import DeliveryMarker, Warehouse
from tallyhouse.streaming.repeats import thin_repeats
from tallyhouse.streaming.runner import Stream

CURRENT_USER_DEVICES = TableSpec(
    name="user_devices_current",
    schema="user_id string, browser_type string, device_activity_datelist array<date>, last_active_date date",
    key=USER_BROWSER_DATELIST_SPEC.keys,
)
# Unlike the published snapshots, these date lists include the latest day, which is still open.
CURRENT_HOSTS = TableSpec(
    name="hosts_current",
    schema="host string, host_activity_datelist array<date>",
    key=("host",),
)
PUBLISHED_HOSTS = TableSpec(
    name="hosts_published", schema=HOSTS.schema, key=HOSTS.key, period=HOSTS.period
)


def user_devices_stream(warehouse: Warehouse, devices: DataFrame) -> Stream:
    """Build a stream that upserts each batch's user-browser pairs into ``user_devices_current``.

    Their date lists are kept in Spark's state store.
    """
    spec = USER_BROWSER_DATELIST_SPEC
    browsers_df = devices.select("device_id", "browser_type").distinct()

    def aggregate_datelists(events_df: DataFrame) -> DataFrame:
        visits_df = (
            parse_hits(events_df).select("user_id", "device_id", spec.day).dropna()
        )
        activity_df = lookup_join(
            thin_repeats(visits_df, visits_df.columns), browsers_df, ["device_id"]
        )
        return collect_datelists(activity_df, spec).withColumn(
            "last_active_date", F.col(spec.dates)[0]
        )

    table = warehouse.table(CURRENT_USER_DEVICES)
    return Stream(
        warehouse,
        CURRENT_USER_DEVICES.name,
        WEB_EVENTS,
        table.upsert,
        aggregate_datelists,
    )


def hosts_cumulated_stream(warehouse: Warehouse) -> Stream:
    """Build a stream that writes a day to ``hosts_published`` once a later day is seen, and corrects it on late events."""
    current_table = warehouse.table(CURRENT_HOSTS)
    published_table = warehouse.table(PUBLISHED_HOSTS)

    def process_batch(batch_df: DataFrame, delivery: DeliveryMarker) -> None:
        activity_log = build_activity_log(host_activity(batch_df), HOST_DATELIST_SPEC)
        if activity_log.last_day is None:
            return
        existing_df = current_table.read()
        changed_df = checkpoint(
            changed_datelists(existing_df, activity_log.datelists, HOST_DATELIST_SPEC)
        )

        # The first batch also publishes an empty partition for the preceding day, to record the stream's progress.
        published_days = published_table.periods()
        first_pending_day = (
            shift_period(published_days[-1], 1)
            if published_days
            else shift_period(activity_log.first_day, -1)
        )
        pending_days = date_range(
            first_pending_day, shift_period(activity_log.last_day, -1)
        )
        hosts_df = changed_df.unionByName(
            existing_df.join(changed_df, "host", "left_anti"), allowMissingColumns=True
        )
        since = F.least("first_added", F.lit(first_pending_day))
        snapshots_df = tiled_datelist_backfill(
            hosts_df if pending_days else changed_df,
            HOST_DATELIST_SPEC,
            through=(pending_days or published_days)[-1],
            since=since,
        )
        published_table.upsert(snapshots_df, delivery, periods=pending_days)
        current_table.upsert(changed_df, delivery)

    return Stream(warehouse, PUBLISHED_HOSTS.name, WEB_EVENTS, process_batch)


def stream_user_devices(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream all page hits and return the current date list for each user and browser."""
    warehouse = Warehouse(spark, warehouse_dir)
    user_devices_stream(warehouse, DEVICES.read(spark, source_dir)).replay(source_dir)
    return warehouse.table(CURRENT_USER_DEVICES).read()


def stream_hosts_cumulated(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream all page hits and return the daily host snapshots for every day but the last, which is still open."""
    warehouse = Warehouse(spark, warehouse_dir)
    hosts_cumulated_stream(warehouse).replay(source_dir)
    return warehouse.table(PUBLISHED_HOSTS).read()
