"""Anomaly detection for the daily logs delivered by partner sites.

Partners have no common trend or weekly seasonality, and one log can fail while the others arrive. Each site is
therefore scored against its own baseline, built from medians so that it is robust to the incidents themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.spine import forward_fill, latest_period
from tallyhouse.plans.web.anomalies import MAD_TO_SIGMA, poisson_residual
from tallyhouse.plans.web.events import parse_hits
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.raw import PARTNER_EVENTS

_BASELINE_WINDOW_DAYS = 10
# Sites with fewer active days, such as a one-off misspelled host name, have too little data for a baseline.
_MIN_ACTIVE_DAYS = 7
_HOURS_PER_DAY = 24


def _aggregate_daily_site_traffic(events_df: DataFrame) -> DataFrame:
    """Aggregate traffic per site and active day. ``share_after`` is the usual share of traffic after ``last_hour``."""
    hour = F.hour("event_ts")
    user_hits = F.when(F.isnotnull("user_id"), F.col("hits"))
    hits_df = parse_hits(events_df).filter(F.isnotnull("host"))
    user_hours_df = checkpoint(
        hits_df.groupBy("host", "event_date", "user_id", hour.alias("hour")).count()
    )
    daily_df = (
        user_hours_df.groupBy("host", "event_date", "user_id")
        .agg(F.sum("count").alias("hits"), F.max("hour").alias("hour"))
        .groupBy("host", "event_date")
        .agg(
            F.sum("hits").alias("hits"),
            F.max(user_hits).alias("top_user_hits"),
            F.max("hour").alias("hour"),
        )
    )
    # Count each user once per hour so that crawlers do not skew the hourly profile.
    site_window = Window.partitionBy("host")
    share_after = F.zeroifnull(
        F.sum("count").over(site_window.orderBy("hour").rangeBetween(1, _HOURS_PER_DAY))
    ) / F.sum("count").over(site_window)
    hourly_profile_df = (
        user_hours_df.groupBy("host", "hour")
        .count()
        .select("host", "hour", share_after.alias("share_after"))
    )
    return daily_df.join(hourly_profile_df, ["host", "hour"]).withColumnRenamed(
        "hour", "last_hour"
    )


def _with_expected_hits(daily_df: DataFrame) -> DataFrame:
    """Add ``expected_hits`` (the site's rolling median times its weekday or weekend factor) and an anomaly ``score``."""
    site_window = Window.partitionBy("host")
    nonzero_hits = F.nullif("hits", F.lit(0))
    baseline_window = site_window.orderBy("day").rowsBetween(
        -_BASELINE_WINDOW_DAYS, _BASELINE_WINDOW_DAYS
    )
    rolling_median = F.get(
        F.sort_array("nearby"), F.floor(F.size("nearby") / 2).cast("int")
    )
    residual = poisson_residual(F.col("hits"), F.col("expected_hits"))
    return (
        daily_df.withColumn(
            "nearby", F.collect_list(nonzero_hits).over(baseline_window)
        )
        .withColumn(
            "factor",
            F.median(nonzero_hits / rolling_median).over(
                Window.partitionBy("host", F.weekday("day") >= 5)
            ),
        )
        .withColumn(
            "nearby",
            F.collect_list(nonzero_hits / F.col("factor")).over(baseline_window),
        )
        .withColumn(
            "level",
            F.last(rolling_median, ignorenulls=True).over(site_window.orderBy("day")),
        )
        .withColumn(
            "is_known", F.count(nonzero_hits).over(site_window) >= _MIN_ACTIVE_DAYS
        )
        .withColumn(
            "expected_hits",
            F.when(F.col("is_known"), F.col("level") * F.coalesce("factor", F.lit(1))),
        )
        .withColumn(
            "spread",
            MAD_TO_SIGMA
            * F.median(F.when(nonzero_hits > 0, F.abs(residual))).over(site_window),
        )
        .withColumn("score", residual / F.greatest("spread", F.lit(1)))
    )


def partner_log_anomalies(
    spark: SparkSession, source_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Score each partner site's daily traffic against its own baseline and classify the anomalies.

    Returns one row per site and day, starting at the site's first active day. ``expected_hits`` is null for
    sites with fewer than seven active days. ``anomaly`` is null on a normal day; otherwise it is the first
    of these labels whose deviation reaches ``threshold``:

    * ``outage``: no hits at all.
    * ``cut_off``: the log ends early, while more hits were expected.
    * ``thinned``: too few hits, but the log does not end early.
    * ``crawler_burst``: too many hits, and one user accounts for at least half of the excess.
    * ``traffic_spike``: too many hits, not attributable to a single user.
    """
    active_days_df = checkpoint(
        _aggregate_daily_site_traffic(PARTNER_EVENTS.read(spark, source_dir))
    )
    filled_df = forward_fill(
        active_days_df,
        ["host"],
        "event_date",
        latest_period(active_days_df, "event_date"),
        into="day",
    )
    observed_cols = {
        name: F.when(F.col("event_date") == F.col("day"), F.col(name))
        for name in active_days_df.columns
    }
    count_cols = {
        name: F.zeroifnull(observed_cols[name]) for name in ("hits", "top_user_hits")
    }
    scored_df = _with_expected_hits(
        filled_df.withColumns({**count_cols, "last_hour": observed_cols["last_hour"]})
    )

    hits = F.col("hits")
    expected = F.col("expected_hits")
    score = F.col("score")
    # Hits are clustered into visits, so an early end must reach twice the threshold to be significant.
    ends_early = (
        poisson_residual(F.lit(0), expected * F.col("share_after")) <= -2 * threshold
    )
    anomaly = (
        F.when((score <= -threshold) & (hits == 0), "outage")
        .when(ends_early, "cut_off")
        .when(score <= -threshold, "thinned")
        .when(
            (score >= threshold) & (2 * F.col("top_user_hits") >= hits - expected),
            "crawler_burst",
        )
        .when(score >= threshold, "traffic_spike")
    )
    event_date = F.col("day").alias("event_date")
    return scored_df.select(
        "host",
        event_date,
        *count_cols,
        "last_hour",
        expected,
        score,
        anomaly.alias("anomaly"),
    )
