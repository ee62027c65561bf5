"""Type 2 slowly changing dimensions (SCD2): one row per interval of unchanged tracked values for an entity.

Interval bounds are inclusive, and a row is open if it ends in the latest period. Comparisons are null-safe.
Input must have at most one row per entity and period, so window partition size is bounded by the period count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_null_safe_equal
from tallyhouse.functions.periods import Period, period_range, shift_period
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.spine import latest_period


@dataclass(frozen=True)
class HistorySpec:
    """Column mapping from periodic snapshots to an SCD2 history table.

    Attributes:
        keys: The columns that identify an entity.
        period: The snapshot's period column. In a history table it holds the as-of period.
        tracked: The columns whose change opens a new interval.
        start, end: The column names for the interval's first and last period.
        attributes: Untracked columns; an interval takes their values from its last period.
    """

    keys: tuple[str, ...]
    period: str
    tracked: tuple[str, ...]
    start: str
    end: str
    attributes: tuple[str, ...] = ()

    @property
    def values(self) -> tuple[str, ...]:
        return (*self.attributes, *self.tracked)

    @property
    def interval_columns(self) -> list[str]:
        return [*self.keys, *self.values, self.start, self.end]


def flag_changes(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add ``previous_<column>`` for each tracked column, and a ``change_indicator`` (0 on an entity's first row)."""
    entity_window = Window.partitionBy(*spec.keys).orderBy(spec.period)
    previous_cols = {name: f"previous_{name}" for name in spec.tracked}
    has_changed = F.lag(spec.period).over(
        entity_window
    ).isNotNull() & ~all_null_safe_equal(previous_cols.items())
    lag_exprs = {
        alias: F.lag(name).over(entity_window) for name, alias in previous_cols.items()
    }
    return snapshots.withColumns(lag_exprs).withColumn(
        "change_indicator", has_changed.cast("int")
    )


def assign_streaks(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Apply ``flag_changes`` and add a ``streak_identifier`` that numbers each entity's streaks from 0."""
    running_window = (
        Window.partitionBy(*spec.keys)
        .orderBy(spec.period)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return flag_changes(snapshots, spec).withColumn(
        "streak_identifier", F.sum("change_indicator").over(running_window)
    )


def snapshots_to_intervals(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Convert each snapshot row to a single-period interval."""
    period = F.col(spec.period)
    return snapshots.withColumns({spec.start: period, spec.end: period}).select(
        spec.interval_columns
    )


def collapse_intervals(intervals: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge an entity's consecutive intervals with equal tracked values, even across missing periods."""
    entity_window = Window.partitionBy(*spec.keys).orderBy(spec.period)
    running_window = entity_window.rowsBetween(Window.unboundedPreceding, 0)
    latest_change = F.max(
        F.when(F.col("change_indicator") == 1, F.col(spec.period))
    ).over(running_window)
    run_start = F.coalesce(latest_change, F.min(spec.period).over(running_window))
    # The last interval of a run already has the run's end and attributes, so no aggregation is needed.
    return (
        flag_changes(
            intervals.drop(spec.period).withColumnRenamed(spec.start, spec.period), spec
        )
        .withColumns(
            {
                spec.start: run_start,
                "_ends_run": F.lead("change_indicator", 1, 1).over(entity_window) == 1,
            }
        )
        .filter("_ends_run")
        .select(spec.interval_columns)
    )


def scd2_backfill(
    snapshots: DataFrame, spec: HistorySpec, as_of: Period | Column | None = None
) -> DataFrame:
    """Build the full history in one shuffle from the snapshots up to ``as_of`` (all snapshots by default)."""
    if as_of is None:
        as_of = latest_period(snapshots, spec.period)
    else:
        snapshots = snapshots.filter(F.col(spec.period) <= as_of)
    return collapse_intervals(snapshots_to_intervals(snapshots, spec), spec).withColumn(
        spec.period, F.lit(as_of)
    )


def scd2_classify(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec, period: Period
) -> DataFrame:
    """Classify the changes between the snapshot for ``period`` and the history as of the previous period.

    Returns one row per history row and per new entity, with the keys, the interval bounds, the ``old``
    and ``new`` structs, and a ``status`` of historical, unchanged, changed, missing or new. Only open
    rows are joined.
    """
    is_open = F.col(spec.end) == shift_period(period, -1)
    existing_df = history.select(
        *spec.keys, spec.start, spec.end, F.struct(*spec.values).alias("old")
    )
    incoming_df = snapshot.filter(F.col(spec.period) == period).select(
        *spec.keys, F.struct(*spec.values).alias("new")
    )
    status = (
        F.when(F.isnull("old"), "new")
        .when(F.isnull("new"), "missing")
        .when(
            all_null_safe_equal(
                (f"old.{name}", f"new.{name}") for name in spec.tracked
            ),
            "unchanged",
        )
        .otherwise("changed")
    )
    compared_df = (
        existing_df.filter(is_open)
        .join(incoming_df, list(spec.keys), "full")
        .withColumn("status", status)
    )
    closed_df = existing_df.filter(~is_open).withColumn("status", F.lit("historical"))
    return compared_df.unionByName(closed_df, allowMissingColumns=True)


def scd2_step(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec, period: Period
) -> DataFrame:
    """Incrementally update a history by one period, keeping, extending, closing or opening intervals.

    An entity missing from the snapshot keeps its row, now closed, and gets a new one if it reappears.
    """
    status = F.col("status")
    current_period = F.lit(period)

    def build_interval(side: str, start: Column, end: Column) -> Column:
        return F.struct(
            *(f"{side}.{name}" for name in spec.values),
            start.alias(spec.start),
            end.alias(spec.end),
        )

    old_interval = build_interval("old", F.col(spec.start), F.col(spec.end))
    new_interval = build_interval(
        "new",
        F.when(status == "unchanged", F.col(spec.start)).otherwise(current_period),
        current_period,
    )
    intervals = (
        F.when(status == "changed", F.array(old_interval, new_interval))
        .when(status.isin("unchanged", "new"), F.array(new_interval))
        .otherwise(F.array(old_interval))
    )
    classified_df = scd2_classify(history, snapshot, spec, period)
    return classified_df.select(
        *spec.keys, F.inline(intervals), current_period.alias(spec.period)
    )


def scd2_extend(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec, period: Period
) -> DataFrame:
    """Update a history like ``scd2_step``, but extend the last interval of an entity that reappears unchanged.

    The result therefore always equals ``scd2_backfill`` as of ``period``, even for snapshots with gaps.
    """
    incoming_df = snapshots_to_intervals(
        snapshot.filter(F.col(spec.period) == period), spec
    )
    intervals = history.select(spec.interval_columns).union(incoming_df)
    return collapse_intervals(intervals, spec).withColumn(spec.period, F.lit(period))


def scd2_expand(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Explode each interval into one row per period. This is the inverse of ``scd2_backfill``."""
    periods = F.explode(period_range(F.col(spec.start), F.col(spec.end)))
    return history.select(*spec.keys, *spec.values, periods.alias(spec.period))


def point_in_time_join(
    facts: DataFrame, history: DataFrame, spec: HistorySpec, at: Column
) -> DataFrame:
    """Left join each fact to the interval and tracked values in effect for its entity in period ``at``."""
    intervals = history.select(*spec.keys, *spec.tracked, spec.start, spec.end)
    return lookup_join(
        facts,
        intervals,
        spec.keys,
        "left",
        at.between(F.col(spec.start), F.col(spec.end)),
    )


def find_history_violations(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the intervals that violate SCD2 invariants, with their ``previous_end`` and ``defect`` type.

    An interval is ``inverted`` if it ends before it starts, an ``overlap`` if it starts before an earlier one has
    ended, a ``gap`` if it follows uncovered periods, and ``unmerged`` if it repeats the previous tracked values.
    """
    entity_window = Window.partitionBy(*spec.keys).orderBy(spec.start, spec.end)
    start = F.col(spec.start)
    previous_end = F.col("previous_end")
    tracked_values = F.struct(*spec.tracked)
    defect = (
        F.when(start > F.col(spec.end), "inverted")
        .when(start <= previous_end, "overlap")
        .when(start > previous_end + 1, "gap")
        .when(tracked_values == F.lag(tracked_values).over(entity_window), "unmerged")
    )
    return (
        history.withColumn(
            "previous_end",
            F.max(spec.end).over(
                entity_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(*spec.keys, spec.start, spec.end, previous_end, defect.alias("defect"))
        .filter(F.isnotnull("defect"))
    )
