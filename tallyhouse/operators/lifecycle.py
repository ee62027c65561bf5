"""Lifecycle states: classify each entity as new, continued, returned, lapsed or dormant in each period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.periods import Period, period_range
from tallyhouse.operators.spine import forward_fill, latest_period
from tallyhouse.operators.tiles import Tiling, tile_columns


class LifecycleLabels(NamedTuple):
    """Output labels for the five lifecycle states."""

    new: str
    continued: str
    returned: str
    lapsed: str
    dormant: str


@dataclass(frozen=True)
class LifecycleSpec:
    """Configuration for deriving a lifecycle state table from activity data.

    Attributes:
        keys: The columns that identify an entity.
        period: The input column holding the period in which the entity was active.
        labels: The state labels.
        first_active, last_active, state, snapshot_period: The output column names.
    """

    keys: tuple[str, ...]
    period: str
    labels: LifecycleLabels
    first_active: str = "first_active"
    last_active: str = "last_active"
    state: str = "state"
    snapshot_period: str = "snapshot_period"

    @property
    def columns(self) -> list[str]:
        return [
            *self.keys,
            self.first_active,
            self.last_active,
            self.state,
            self.snapshot_period,
        ]


def lifecycle_state(
    is_active: Column, was_active: Column, labels: LifecycleLabels
) -> Column:
    """Derive the state from current and previous period activity. A null ``was_active`` means not seen before."""
    return (
        F.when(is_active & was_active.isNull(), labels.new)
        .when(is_active & was_active, labels.continued)
        .when(is_active, labels.returned)
        .when(~is_active & was_active, labels.lapsed)
        .otherwise(labels.dormant)
    )


def _active_periods(activity: DataFrame, spec: LifecycleSpec) -> DataFrame:
    grain = [*spec.keys, spec.period]
    return activity.filter(~any_null(grain)).select(grain).distinct()


def _with_state(
    df: DataFrame, spec: LifecycleSpec, previous_active_period: Column
) -> DataFrame:
    """Add the state column, given the entity's latest active period before the row's snapshot period."""
    current_period = F.col(spec.snapshot_period)
    state = lifecycle_state(
        F.col(spec.last_active) == current_period,
        previous_active_period == current_period - 1,
        spec.labels,
    )
    return df.withColumn(spec.state, state).select(*spec.columns, *tile_columns(df))


def lifecycle_backfill(
    activity: DataFrame,
    spec: LifecycleSpec,
    through: Period | Column | None = None,
    tiling: Tiling | None = None,
) -> DataFrame:
    """Backfill each entity's state for every period from its first up to ``through``, using ``tiling`` if given.

    ``through`` defaults to the period after the latest activity, in which no entity is active.
    """
    if through is None:
        through = latest_period(activity, spec.period) + 1
    entity_window = Window.partitionBy(*spec.keys).orderBy(spec.period)
    sparse_df = _active_periods(activity, spec).withColumns(
        {
            spec.first_active: F.first(spec.period).over(entity_window),
            spec.last_active: F.col(spec.period),
            "_earlier": F.lag(spec.period).over(entity_window),
        }
    )
    dense_df = forward_fill(
        sparse_df, spec.keys, spec.period, through, spec.snapshot_period, tiling
    )
    is_active = F.col(spec.period) == F.col(spec.snapshot_period)
    return _with_state(
        dense_df,
        spec,
        F.when(is_active, F.col("_earlier")).otherwise(F.col(spec.period)),
    )


def lifecycle_step(
    previous_snapshot: DataFrame,
    activity: DataFrame,
    spec: LifecycleSpec,
    period: Period,
) -> DataFrame:
    """Compute the states for ``period`` incrementally from the previous snapshot and the activity in ``period``."""
    current_period = F.lit(period)
    previous_df = previous_snapshot.select(
        *spec.keys, spec.first_active, F.col(spec.last_active).alias("_earlier")
    )
    current_df = activity.filter(
        (F.col(spec.period) == current_period) & ~any_null(spec.keys)
    ).select(*spec.keys, spec.period)
    merged_df = (
        previous_df.unionByName(current_df, allowMissingColumns=True)
        .groupBy(*spec.keys)
        .agg(
            F.coalesce(F.min(spec.first_active), current_period).alias(
                spec.first_active
            ),
            F.coalesce(F.max(spec.period), F.max("_earlier")).alias(spec.last_active),
            F.max("_earlier").alias("_earlier"),
            current_period.alias(spec.snapshot_period),
        )
    )
    return _with_state(merged_df, spec, F.col("_earlier"))


def collect_active_periods(activity: DataFrame, spec: LifecycleSpec) -> DataFrame:
    """Collect each key's sorted, distinct active periods into ``career``. Keeps null keys and supports streaming."""
    active_periods = F.sort_array(F.collect_set(spec.period)).alias("career")
    return (
        activity.filter(F.isnotnull(spec.period))
        .groupBy(*spec.keys)
        .agg(active_periods)
    )


def lifecycle_as_of(
    histories: DataFrame, spec: LifecycleSpec, period: Period
) -> DataFrame:
    """Compute the states as of ``period`` from ``career`` arrays, which must not contain later periods."""
    current_period = F.lit(period)
    snapshot_df = histories.filter(~any_null(spec.keys)).withColumns(
        {
            spec.first_active: F.array_min("career"),
            spec.last_active: F.array_max("career"),
            spec.snapshot_period: current_period,
        }
    )
    return _with_state(
        snapshot_df, spec, F.array_max(F.array_remove("career", current_period))
    )


def lifecycle_from_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    period_col: str,
    active_col: str,
    labels: LifecycleLabels,
) -> DataFrame:
    """Add ``was_active``, the active flag from the entity's previous snapshot, and the resulting ``state``."""
    was_active = F.lag(active_col).over(Window.partitionBy(*keys).orderBy(period_col))
    return snapshots.withColumn("was_active", was_active).withColumn(
        "state", lifecycle_state(F.col(active_col), F.col("was_active"), labels)
    )


def cohort_survival(activity: DataFrame, spec: LifecycleSpec) -> DataFrame:
    """Compute survival counts per ``cohort`` (first active period), up to the latest period in ``activity``.

    For each period, counts the cohort's ``members`` and those that are ``active``, ``returned`` (active after
    a gap) and ``surviving`` (active in that period or later). Identical activity histories are aggregated
    before being exploded by period.
    """
    histories = (
        collect_active_periods(activity.filter(~any_null(spec.keys)), spec)
        .groupBy("career")
        .count()
        .withColumns(
            {
                "cohort": F.array_min("career"),
                "_through": latest_period(activity, spec.period),
            }
        )
    )
    current_period = F.col(spec.period)
    is_active = F.array_contains("career", current_period)
    conditions = {
        "members": F.lit(True),
        "active": is_active,
        "returned": is_active
        & (current_period > F.col("cohort"))
        & ~F.array_contains("career", current_period - 1),
        "surviving": F.array_max("career") >= current_period,
    }
    return (
        histories.withColumn(
            spec.period, F.explode(period_range(F.col("cohort"), F.col("_through")))
        )
        .groupBy("cohort", spec.period)
        .agg(
            *(
                F.sum(condition.cast("long") * F.col("count")).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
