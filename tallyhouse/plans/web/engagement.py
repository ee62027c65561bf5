"""User engagement, retention and churn metrics across all devices. Each report scans the events once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.bitmasks import (
    to_bit_string,
    count_bits,
    datelist_to_int,
    count_active_days,
)
from tallyhouse.functions.periods import as_date, shift_period
from tallyhouse.operators.datelists import (
    ActivityLog,
    DateListSpec,
    build_activity_log,
    bitmask_step,
    daily_activity,
    tiled_bitmask_backfill,
)
from tallyhouse.operators.engagement import (
    activity_streaks,
    cohort_retention,
    growth_accounting,
    rolling_actives,
    state_transitions,
)
from tallyhouse.operators.lifecycle import LifecycleLabels
from tallyhouse.operators.markov import project_states
from tallyhouse.plans.web.events import events_within, parse_hits, with_text_user_id
from tallyhouse.plans.web.user_devices import DATELIST_TOP_BIT, REPORT_DAY
from tallyhouse.sources.raw import WEB_EVENTS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Warehouse

USER_DATELIST_SPEC = DateListSpec(keys=("user_id",))
USER_STATE_LABELS = LifecycleLabels(
    "new",
    continued="retained",
    returned="resurrected",
    lapsed="churned",
    dormant="stale",
)
ACTIVE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}
# The current day is the most significant bit (2**31) and the first character of the bit string.
RECENT_TOP_BIT = 31
# Lookback range for each flag, in days before the current day.
ACTIVITY_FLAGS = {
    "is_daily_active": range(0, 1),
    "is_weekly_active": range(0, 7),
    "is_monthly_active": range(0, 30),
    "was_active_previous_week": range(7, 14),
}

USER_BITMASKS = TableSpec(
    name="user_bitmask_history",
    schema="user_id string, today_date date, datelist_int bigint",
    key=("user_id", "today_date"),
    period="today_date",
)


def _daily_user_activity(events: DataFrame) -> DataFrame:
    return with_text_user_id(daily_activity(parse_hits(events), USER_DATELIST_SPEC))


def build_user_activity_log(events: DataFrame) -> ActivityLog:
    """Collect each user's active dates. Anonymous events still count towards the log's date range."""
    # The rows are already distinct, so partial aggregation before the shuffle would bring no benefit.
    return build_activity_log(
        _daily_user_activity(events).repartition("user_id"), USER_DATELIST_SPEC
    )


def seed_user_bitmasks(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    """Write the bitmasks for ``day`` from all events up to that date, to bootstrap incremental loads."""
    empty_snapshot = USER_BITMASKS.empty(warehouse.spark)
    activity = _daily_user_activity(events_within(events, last_day=day))
    masks = bitmask_step(
        empty_snapshot, activity, USER_DATELIST_SPEC, day, DATELIST_TOP_BIT
    )
    warehouse.table(USER_BITMASKS).replace_periods(masks, [day])


def load_user_bitmasks(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    """Write the bitmasks for ``day`` by merging that day's events into the previous day's snapshot."""
    table = warehouse.table(USER_BITMASKS)
    activity = _daily_user_activity(events_within(events, day, day))
    table.replace_periods(
        bitmask_step(
            table.read_previous(day),
            activity,
            USER_DATELIST_SPEC,
            day,
            DATELIST_TOP_BIT,
        ),
        [day],
    )


def user_activity_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's bitmask for the last 32 days, with daily, weekly and monthly activity flags."""
    log = build_user_activity_log(WEB_EVENTS.read(spark, source_dir))
    mask_expr = datelist_to_int(
        F.col(USER_DATELIST_SPEC.dates), as_date(log.last_day), RECENT_TOP_BIT
    )
    mask = F.col("activity_int")
    return log.datelists.withColumn("activity_int", mask_expr).select(
        "user_id",
        mask,
        to_bit_string(mask).alias("activity_bits"),
        count_bits(mask).alias("active_days"),
        *(
            (count_active_days(mask, day_offsets, RECENT_TOP_BIT) > 0).alias(flag)
            for flag, day_offsets in ACTIVITY_FLAGS.items()
        ),
    )


def user_bitmask_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return each user's daily activity bitmasks, a fixed-width alternative to date lists."""
    log = build_user_activity_log(WEB_EVENTS.read(spark, source_dir))
    table = Warehouse(spark, warehouse_dir).table(USER_BITMASKS)
    table.replace(
        tiled_bitmask_backfill(
            log.datelists,
            USER_DATELIST_SPEC,
            as_date(log.last_day) + 1,
            DATELIST_TOP_BIT,
        )
    )
    return table.read()


def user_bitmask_daily_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Seed ``user_bitmask_history`` with the previous day, load ``day`` incrementally and return its bitmasks."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = WEB_EVENTS.read(spark, source_dir)
    seed_user_bitmasks(warehouse, events, shift_period(day, -1))
    load_user_bitmasks(warehouse, events, day)
    return warehouse.table(USER_BITMASKS).read([day])


def active_users_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU / MAU) for each day."""
    active_counts = rolling_actives(
        build_user_activity_log(WEB_EVENTS.read(spark, source_dir)), ACTIVE_WINDOWS
    )
    return active_counts.withColumn("stickiness", F.try_divide("dau", "mau"))


def user_growth_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users for each day."""
    counts = growth_accounting(
        build_user_activity_log(WEB_EVENTS.read(spark, source_dir)), USER_STATE_LABELS
    )
    return counts.withColumnsRenamed(
        {state: f"{state}_users" for state in USER_STATE_LABELS}
    )


def user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the retention triangle: the fraction of each daily new-user cohort active on each later day."""
    return cohort_retention(
        build_user_activity_log(WEB_EVENTS.read(spark, source_dir))
    ).select(
        F.col("cohort").alias("cohort_date"),
        "day_offset",
        F.col("members").alias("cohort_size"),
        F.col("active").alias("active_users"),
        (F.col("active") / F.col("members")).alias("retention"),
    )


def user_activity_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's longest streak of consecutive active days and current streak as of the latest day."""
    return activity_streaks(build_user_activity_log(WEB_EVENTS.read(spark, source_dir)))


def user_state_forecast(
    spark: SparkSession, source_dir: str, days: int = 30
) -> DataFrame:
    """Forecast user counts per lifecycle state from historical daily transition rates, assuming no new users."""
    transitions = state_transitions(
        build_user_activity_log(WEB_EVENTS.read(spark, source_dir)), USER_STATE_LABELS
    )
    return project_states(transitions, USER_STATE_LABELS, days).toDF(
        "days_ahead", "state", "expected_users"
    )
