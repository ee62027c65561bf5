"""Anomaly detection on daily host traffic.

The baseline uses visitor counts, which a single crawler cannot inflate. A host's expected visitors
are its long-run share of the network baseline, which accounts for trend and day-of-week seasonality.
Counts are square-root transformed to stabilise the variance across small and large hosts, and the
residuals are scaled by a robust estimate of each host's standard deviation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.spine import forward_fill, latest_period, period_spine
from tallyhouse.plans.web.events import parse_hits
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.raw import WEB_EVENTS

# A day's load is incomplete if total visitors across all hosts fall below this fraction of the rolling median.
_MIN_COMPLETE_RATIO = 0.5
_BASELINE_WINDOW_DAYS = 7
# Scale factor that converts a median absolute deviation (MAD) to a standard deviation.
MAD_TO_SIGMA = 1.4826
_COUNT_COLUMNS = ("hits", "visitors", "top_visitor_hits")


def _aggregate_daily_host_counts(events: DataFrame) -> DataFrame:
    """Aggregate hit and visitor counts per host and day. Anonymous visitors are identified by device ID."""
    return (
        parse_hits(events)
        .groupBy(
            "host",
            "event_date",
            "user_id",
            F.when(F.isnull("user_id"), F.col("device_id")),
        )
        .count()
        .groupBy("host", "event_date")
        .agg(
            F.sum("count").alias("hits"),
            F.count("*").alias("visitors"),
            F.max("count").alias("top_visitor_hits"),
        )
    )


def _compute_network_baseline(daily_counts: DataFrame) -> DataFrame:
    """Return each day's ``is_complete`` flag and expected visitors across all hosts (``network``).

    The trend and weekday effect are medians, so an incident on one host does not skew other hosts' baselines.
    """
    day = F.col("event_date")
    total = F.col("total")
    trend = F.col("trend")
    rolling_stats = (
        daily_counts.groupBy(day)
        .agg(F.sum("visitors").alias("total"))
        .withColumn(
            "day",
            F.explode(
                F.sequence(day - _BASELINE_WINDOW_DAYS, day + _BASELINE_WINDOW_DAYS)
            ),
        )
        .groupBy("day")
        .agg(
            F.median(total).alias("trend"),
            F.max(F.when(day == F.col("day"), total)).alias("total"),
        )
    )
    is_complete = (total >= _MIN_COMPLETE_RATIO * trend).eqNullSafe(True)
    weekday_effect = F.median(F.when(is_complete, total / trend)).over(
        Window.partitionBy(F.dayofweek("day"))
    )
    baseline = F.zeroifnull(trend) * F.coalesce(weekday_effect, F.lit(1.0))
    calendar = (
        period_spine(daily_counts, "event_date")
        .toDF("day")
        .join(rolling_stats, "day", "left")
    )
    return calendar.select(
        "day", is_complete.alias("is_complete"), baseline.alias("network")
    )


def poisson_residual(observed: Column, expected: Column) -> Column:
    """Return the difference between Anscombe-transformed counts, in standard deviations of Poisson noise."""
    return 2 * (F.sqrt(observed + 3 / 8) - F.sqrt(expected + 3 / 8))


def _with_anomaly_scores(daily_counts: DataFrame) -> DataFrame:
    """Add hit and visitor anomaly scores, estimating each host's baseline and dispersion from complete days."""
    host_window = Window.partitionBy("host")
    hits = F.col("hits")
    visitors = F.col("visitors")
    expected = F.col("expected_visitors")

    def if_complete(value: Column) -> Column:
        return F.when(F.col("is_complete"), value)

    def robust_stddev(residual: Column) -> Column:
        return F.greatest(
            MAD_TO_SIGMA * F.median(if_complete(F.abs(residual))).over(host_window),
            F.lit(1.0),
        )

    share = F.zeroifnull(
        F.sum(if_complete(visitors)).over(host_window)
        / F.sum(if_complete(F.col("network"))).over(host_window)
    )
    # Score consecutive zero-traffic days together so that outages are also detected on small hosts.
    gap_window = Window.partitionBy("host", "active_days_so_far", hits == 0)
    visitors_residual = if_complete(
        poisson_residual(visitors, F.sum(if_complete(expected)).over(gap_window))
    )
    hits_residual = poisson_residual(hits, F.col("expected_hits"))
    return (
        daily_counts.withColumn("expected_visitors", share * F.col("network"))
        .withColumn(
            "hits_per_visitor", F.median(F.try_divide(hits, visitors)).over(host_window)
        )
        .withColumn("expected_hits", expected * F.col("hits_per_visitor"))
        .withColumn(
            "active_days_so_far", F.count_if(hits > 0).over(host_window.orderBy("day"))
        )
        .withColumn(
            "hits_score",
            hits_residual
            / F.greatest(robust_stddev(hits_residual), F.sqrt("hits_per_visitor")),
        )
        .withColumn(
            "visitors_score",
            visitors_residual / robust_stddev(poisson_residual(visitors, expected)),
        )
    )


def host_traffic_anomalies(
    spark: SparkSession, source_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Score each host's daily traffic against its baseline, and flag outages, incomplete loads and bursts.

    Returns one row per host and day, starting on the host's first day. ``anomaly`` is null or one of:

    * ``incomplete_load``: both the host's traffic and total network traffic are abnormally low.
    * ``outage``: visitors are at least ``threshold`` standard deviations below baseline while other hosts are normal.
    * ``crawler_burst``: a single visitor raises hits at least ``threshold`` standard deviations above baseline.
    * ``traffic_spike``: hits exceed the same threshold, but no single visitor accounts for the excess.
    """
    daily_counts = checkpoint(
        _aggregate_daily_host_counts(WEB_EVENTS.read(spark, source_dir))
    )
    last_day = latest_period(daily_counts, "event_date")
    dense = forward_fill(
        daily_counts.filter(F.isnotnull("host")),
        ["host"],
        "event_date",
        last_day,
        into="day",
    )
    had_traffic = F.col("event_date") == F.col("day")
    dense = dense.withColumns(
        {name: F.when(had_traffic, F.col(name)).otherwise(0) for name in _COUNT_COLUMNS}
    )
    # The baseline is safe to broadcast: it has one row per calendar day regardless of traffic volume.
    scored = _with_anomaly_scores(
        dense.join(F.broadcast(_compute_network_baseline(daily_counts)), "day")
    )

    # Score crawlers against plain Poisson noise: frequent crawls inflate a host's dispersion and would mask each other.
    expected = F.col("expected_hits")
    crawler_score = poisson_residual(
        expected + F.col("top_visitor_hits"), expected
    ) / F.sqrt("hits_per_visitor")
    anomaly = (
        F.when(
            ~F.col("is_complete") & (F.col("hits") <= _MIN_COMPLETE_RATIO * expected),
            "incomplete_load",
        )
        .when(F.col("visitors_score") <= -threshold, "outage")
        .when(crawler_score >= threshold, "crawler_burst")
        .when(F.col("hits_score") >= threshold, "traffic_spike")
    )
    return scored.select(
        "host",
        F.col("day").alias("event_date"),
        *_COUNT_COLUMNS,
        "expected_hits",
        "expected_visitors",
        "hits_score",
        "visitors_score",
        anomaly.alias("anomaly"),
    )
