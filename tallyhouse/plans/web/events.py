"""Timestamp parsing for page hits, and the ingestion job that writes them partitioned by day.

The web loads accept either raw events or rows from the ingested ``page_hits`` table. Routine loads
should use ``page_hits``, because it is partitioned by day.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.periods import shift_period
from tallyhouse.functions.timestamps import (
    parse_date_prefix,
    is_valid_timestamp,
    timestamp_error_reason,
)
from tallyhouse.operators.spine import period_spine
from tallyhouse.scratch import checkpoint, stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import WEB_EVENTS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import DeliveryMarker, Warehouse

PAGE_HITS = TableSpec(
    name="page_hits",
    schema="user_id string, device_id bigint, host string, url string, event_ts timestamp_ntz, event_date date, "
    "received_at timestamp_ntz",
    period="event_date",
)
PAGE_HITS_QUARANTINE = TableSpec(
    name="page_hits_quarantine", schema=f"{WEB_EVENTS.schema}, reason string"
)


def _is_ingested(events: DataFrame) -> bool:
    return PAGE_HITS.period in events.columns


def parse_hits(events: DataFrame) -> DataFrame:
    """Filter to events with a valid timestamp and add ``event_ts`` and ``event_date``, each parsed only if used."""
    if _is_ingested(events):
        return events
    event_time = F.col("event_time")
    parsed_cols = {
        "event_ts": event_time.try_cast("timestamp_ntz"),
        "event_date": parse_date_prefix(event_time),
    }
    return events.filter(is_valid_timestamp(event_time)).withColumns(parsed_cols)


def distinct_visits(events: DataFrame) -> DataFrame:
    """Parse events once and deduplicate them on the columns needed by the user and host date lists.

    The result is staged and can be used in place of ingested hits.
    """
    return stage(
        parse_hits(events)
        .select("user_id", "device_id", "host", "event_date")
        .distinct()
    )


def with_text_user_id(df: DataFrame) -> DataFrame:
    """Cast ``user_id`` to string, the stored type, as IDs overflow 64 bits. The cast is slow, so aggregate first."""
    return df.withColumn("user_id", F.col("user_id").cast("string"))


def events_within(
    events: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Filter events to an inclusive date range, using predicates that are pushed down to the scan.

    Raw timestamps are compared as strings, which orders valid values correctly and avoids parsing other days.
    """
    time_col = F.col("event_date" if _is_ingested(events) else "event_time")
    if first_day is not None:
        events = events.filter(time_col >= first_day.isoformat())
    if last_day is not None:
        events = events.filter(time_col < shift_period(last_day, 1).isoformat())
    return events


def to_page_hits(events: DataFrame) -> DataFrame:
    """Return the ``page_hits`` rows, rebalanced by date to avoid writing many small files per partition."""
    return parse_hits(events).hint("rebalance", "event_date")


def _split_valid_and_quarantined(
    events: DataFrame,
) -> list[tuple[TableSpec, DataFrame]]:
    """Split events into valid ``page_hits`` rows and quarantined rows with invalid timestamps."""
    rejected = events.withColumn(
        "reason", timestamp_error_reason(F.col("event_time"))
    ).filter(F.isnotnull("reason"))
    return [
        (PAGE_HITS, to_page_hits(events)),
        (PAGE_HITS_QUARANTINE, rejected.hint("rebalance")),
    ]


def ingest_events(
    warehouse: Warehouse, events: DataFrame, delivery: DeliveryMarker
) -> None:
    """Append new raw events to ``page_hits`` or its quarantine table. Idempotent per ``delivery``."""
    writes = (
        partial(warehouse.table(spec).append, df, delivery)
        for spec, df in _split_valid_and_quarantined(events)
    )
    run_concurrently(warehouse.spark, *writes)


def web_events_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite ``page_hits`` and its quarantine table from the full source, and return the stored hits.

    Afterwards the two tables contain exactly the source rows, regardless of reruns or changes to the source
    files. To append new files incrementally instead, run the ``page_hits`` stream.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = WEB_EVENTS.read(spark, source_dir)
    run_concurrently(
        spark,
        *(
            partial(warehouse.table(spec).replace, df)
            for spec, df in _split_valid_and_quarantined(events)
        ),
    )
    return warehouse.table(PAGE_HITS).read()


def event_date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return zero-filled daily event counts, from the day before the first event through the day of the last."""
    hits = parse_hits(WEB_EVENTS.read(spark, source_dir))
    counts = checkpoint(
        hits.groupBy(F.col("event_date").alias("series_date")).agg(
            F.count("*").alias("event_count")
        )
    )
    return (
        period_spine(counts, "series_date", lead_in=1)
        .join(counts, "series_date", "left")
        .fillna(0)
    )


def event_lateness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hits by event date and days late, with the cumulative share of each date's hits received by then.

    Use this to size the lookback window for repairs. Hits with a null ``received_at`` count as on time.
    """
    days_late = F.greatest(
        F.datediff(F.col("received_at").cast("date"), "event_date"), F.lit(0)
    ).alias("days_late")
    day_window = Window.partitionBy("event_date")
    return (
        parse_hits(WEB_EVENTS.read(spark, source_dir))
        .groupBy("event_date", days_late)
        .agg(F.count("*").alias("hits"))
        .withColumn(
            "complete_share",
            F.sum("hits").over(day_window.orderBy("days_late"))
            / F.sum("hits").over(day_window),
        )
    )
