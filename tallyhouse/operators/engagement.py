"""Engagement metrics computed from date lists.

An entity's inactive days can be derived from the gaps between its active days. These operators aggregate
identical gaps first and explode only the counts by date, so they never materialise a row per entity per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.periods import as_date, period_range
from tallyhouse.operators.datelists import ActivityLog, active_spans
from tallyhouse.operators.lifecycle import LifecycleLabels, lifecycle_state


def _count_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))


def _with_date_spine(df: DataFrame, log: ActivityLog) -> DataFrame:
    """Append a placeholder row for each day of the log, so that days without activity are reported."""
    days = F.explode(period_range(as_date(log.first_day), as_date(log.last_day)))
    spine_df = df.sparkSession.range(1, numPartitions=1).select(
        days.alias(log.spec.snapshot_day)
    )
    return df.unionByName(spine_df, allowMissingColumns=True)


def rolling_actives(log: ActivityLog, windows: dict[str, int]) -> DataFrame:
    """Return exact daily counts of active entities for each trailing window, given as ``{column: days}``.

    Each entity is counted only by its most recent active day, which makes the counts additive.
    """
    day = F.col(log.spec.day)
    snapshot_day = log.spec.snapshot_day
    coverage_end = F.least("span_end", day + (max(windows.values()) - 1))
    coverage_df = (
        active_spans(log.datelists, log.spec, log.last_day)
        .groupBy(day, coverage_end.alias("reach"))
        .count()
        .withColumn(snapshot_day, F.explode(period_range(day, F.col("reach"))))
    )
    counts = (
        _count_where(F.datediff(snapshot_day, day) < days).alias(name)
        for name, days in windows.items()
    )
    return _with_date_spine(coverage_df, log).groupBy(snapshot_day).agg(*counts)


def _daily_state_counts(log: ActivityLog, labels: LifecycleLabels) -> DataFrame:
    """Return the ``count`` of entities in ``state`` on each day and in ``next_state`` on the following day.

    There may be multiple rows per day and state. ``next_state`` is null on the log's last day.
    """
    day = F.col(log.spec.day)
    snapshot_day = F.col(log.spec.snapshot_day)
    is_active = snapshot_day == day
    was_active = F.when(is_active, F.col("continues")).otherwise(
        snapshot_day == day + 1
    )
    next_state = lifecycle_state(snapshot_day == F.col("span_end"), is_active, labels)
    return (
        active_spans(log.datelists, log.spec, log.last_day)
        .groupBy(day, "span_end", (F.col("previous_day") == day - 1).alias("continues"))
        .count()
        .withColumn(
            log.spec.snapshot_day, F.explode(period_range(day, F.col("span_end")))
        )
        .select(
            snapshot_day,
            lifecycle_state(is_active, was_active, labels).alias("state"),
            F.when(snapshot_day < as_date(log.last_day), next_state).alias(
                "next_state"
            ),
            "count",
        )
    )


def growth_accounting(log: ActivityLog, labels: LifecycleLabels) -> DataFrame:
    """Return daily entity counts per lifecycle state, with one column for each of ``labels``."""
    counts = (_count_where(F.col("state") == label).alias(label) for label in labels)
    return (
        _with_date_spine(_daily_state_counts(log, labels), log)
        .groupBy(log.spec.snapshot_day)
        .agg(*counts)
    )


def state_transitions(log: ActivityLog, labels: LifecycleLabels) -> DataFrame:
    """Return the ``count`` of day-to-day transitions from ``state`` to ``next_state``.

    Rows with a null ``next_state`` count the entities in each state on the last day.
    """
    return (
        _daily_state_counts(log, labels)
        .groupBy("state", "next_state")
        .agg(F.sum("count").alias("count"))
    )


def cohort_retention(log: ActivityLog) -> DataFrame:
    """Return the ``members`` and ``active`` counts per ``cohort`` (first active day) and ``day_offset``."""
    offset = F.col("day_offset")
    active_counts_df = (
        log.datelists.select(
            F.element_at(log.spec.dates, -1).alias("cohort"),
            F.explode(log.spec.dates).alias("day"),
        )
        .groupBy("cohort", F.datediff("day", "cohort").alias("active_offset"))
        .count()
    )
    # The offset-0 row counts the whole cohort, so it is the only row repeated for every later offset.
    is_first_day = F.col("active_offset") == 0
    last_offset = F.when(
        is_first_day, F.datediff(as_date(log.last_day), "cohort")
    ).otherwise(F.col("active_offset"))
    return (
        active_counts_df.withColumn(
            "day_offset", F.explode(F.sequence("active_offset", last_offset))
        )
        .groupBy("cohort", offset)
        .agg(
            _count_where(is_first_day).alias("members"),
            _count_where(offset == F.col("active_offset")).alias("active"),
        )
    )


def activity_streaks(log: ActivityLog) -> DataFrame:
    """Return each entity's ``active_days``, ``longest_streak``, ``longest_start`` and ``current_streak``."""

    def build_state(
        start: Column, end: Column, longest: Column, longest_start: Column
    ) -> Column:
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            longest.alias("longest"),
            longest_start.alias("since"),
        )

    def update_state(acc: Column, day: Column) -> Column:
        start = F.when(acc["end"] == day - 1, acc["start"]).otherwise(day)
        length = F.datediff(day, start) + 1
        longest_start = F.when(length > acc["longest"], start).otherwise(acc["since"])
        return build_state(
            start, day, F.greatest(length, acc["longest"]), longest_start
        )

    initial_state = build_state(as_date(None), as_date(None), F.lit(0), as_date(None))
    is_ongoing = F.col("_streaks.end") == as_date(log.last_day)
    return log.datelists.withColumn(
        "_streaks", F.aggregate(F.reverse(log.spec.dates), initial_state, update_state)
    ).select(
        *log.spec.keys,
        F.size(log.spec.dates).alias("active_days"),
        F.col("_streaks.longest").alias("longest_streak"),
        F.col("_streaks.since").alias("longest_start"),
        F.when(is_ongoing, F.datediff("_streaks.end", "_streaks.start") + 1)
        .otherwise(0)
        .alias("current_streak"),
    )
