"""Sessionization: group an entity's events into sessions separated by an inactivity gap.

Events are pre-aggregated to one span per time slot. A slot is no longer than the allowed gap, so it
can never contain two sessions. This limits an entity's window partition to one row per slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.timestamps import floor_to_minutes


def build_slot_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_minutes: int
) -> DataFrame:
    """Aggregate events to one span per entity and slot, with ``session_start``, ``session_end`` and an ``events`` count."""
    return (
        events.groupBy(
            *keys, floor_to_minutes(F.col(time_col), gap_minutes).alias("_slot")
        )
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count("*").alias("events"),
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_minutes`` apart into sessions.

    Sessions are themselves spans, so stored sessions can be merged incrementally with the spans of new events.
    """
    entity_window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_previous_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    return (
        spans.withColumn("_after_pause", is_new_session)
        .withColumn("_session", F.count_if("_after_pause").over(entity_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )
