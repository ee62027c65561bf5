"""Tests that anomaly detection flags injected incidents without false positives."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

from tallyhouse.plans.web.anomalies import host_traffic_anomalies
from tallyhouse.plans.web.partners import partner_log_anomalies
from tallyhouse.plans.web.sql import host_snapshots_sql
from tallyhouse.sources.raw import PARTNER_EVENTS
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    query,
    collect_sorted_rows,
    write_sources,
)

START = date(2024, 3, 1)


def generate_synthetic_traffic():
    """Generate 40 days of synthetic traffic with an upward trend, weekly seasonality and each type of incident."""
    rng, events = np.random.default_rng(3), []
    baseline_visitors = {
        "large": 80,
        "medium": 30,
        "small": 3,
        **{f"calm{i}": 20 for i in range(6)},
    }
    for offset in range(40):
        event_time = f"{START + timedelta(offset)} 12:00:00"
        for host, baseline in baseline_visitors.items():
            visitors = rng.poisson(
                baseline * (1 + offset / 40) * (0.7 if offset % 7 < 2 else 1)
            )
            if (
                offset == 30
                or (host, offset) == ("medium", 10)
                or (host == "small" and 18 <= offset <= 25)
            ):
                visitors = 0
            if (host, offset) == ("medium", 33):
                visitors *= 4
            users = [
                user for user in range(visitors) for _ in range(rng.integers(1, 4))
            ]
            users += [999] * 400 if (host, offset) == ("large", 5) else []
            events += [
                {"user_id": Decimal(user), "host": host, "event_time": event_time}
                for user in users
            ]
    return events


def test_flags_only_injected_incidents(spark, tmp_path):
    result = host_traffic_anomalies(
        spark, write_sources(tmp_path, web_events=generate_synthetic_traffic())
    )
    flagged = collect_sorted_rows(
        result.filter("anomaly IS NOT NULL").select("anomaly", "host", "event_date")
    )
    detected = {(anomaly, host, (day - START).days) for anomaly, host, day in flagged}
    hosts = ["large", "medium", "small", *(f"calm{i}" for i in range(6))]
    assert detected == {
        ("crawler_burst", "large", 5),
        ("outage", "medium", 10),
        *(("outage", "small", offset) for offset in range(18, 26)),
        *(("incomplete_load", host, 30) for host in hosts),
        ("traffic_spike", "medium", 33),
    }


def test_scores_every_host_and_day(spark, source_dir):
    result = host_traffic_anomalies(spark, source_dir).toArrow()
    host_days_sql = (
        f"SELECT host, today_date FROM ({host_snapshots_sql('today_date <= last_day')})"
    )
    assert_rows_equal(
        result.select(["host", "event_date"]), query(source_dir, host_days_sql)
    )
    assert np.isfinite(result["hits_score"].to_numpy()).all()


def write_partner_logs(source_dir, events):
    pq.write_table(
        make_arrow_table(PARTNER_EVENTS.schema, events),
        PARTNER_EVENTS.path(str(source_dir)),
    )
    return str(source_dir)


def test_baseline_uses_per_partner_trend_and_weekend_seasonality(spark, tmp_path):
    # All hosts, hits and incidents are synthetic.
    rng = np.random.default_rng(4)
    events = [(None, None, f"{START} 01:00:00"), (None, "up", "never")]
    injected = {
        ("up", 9): "outage",
        ("up", 10): "outage",
        ("up", 25): "cut_off",
        ("up", 33): "traffic_spike",
    }
    injected |= {
        ("down", 0): "crawler_burst",
        ("down", 20): "thinned",
        ("down", 49): "outage",
    }
    for host, growth_factor, weekend_factor in (("up", 1.02, 0.5), ("down", 0.99, 1.6)):
        for offset in range(50):
            day, incident = START + timedelta(offset), injected.get((host, offset))
            baseline = (
                150
                * growth_factor**offset
                * (weekend_factor if day.weekday() >= 5 else 1)
            )
            count = rng.poisson(
                baseline
                * {"outage": 0, "thinned": 0.3, "traffic_spike": 3}.get(incident, 1)
            )
            users = [Decimal(user) if user % 5 else None for user in range(count)]
            users += [Decimal(1)] * 400 * (incident == "crawler_burst")
            hits = zip(users, rng.integers(24, size=len(users)))
            last_hour = 9 if incident == "cut_off" else 23
            events += [
                (user, host, f"{day} {hour:02}:00:00")
                for user, hour in hits
                if hour <= last_hour
            ]
    result = partner_log_anomalies(
        spark,
        write_partner_logs(tmp_path, [*events, (None, "UP", f"{START} 01:00:00")]),
    )
    host_days = collect_sorted_rows(result.select("host", "event_date", "anomaly"))
    assert len(host_days) == 3 * 50
    assert {
        (host, (day - START).days): anomaly
        for host, day, anomaly in host_days
        if anomaly
    } == injected
    assert partner_log_anomalies(spark, write_partner_logs(tmp_path, [])).isEmpty()
