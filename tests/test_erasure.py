"""Tests for erasing idle users from both tables and their data files, including crash recovery. Hits are synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.web.erasure import erase_idle_users, idle_user_erasure
from tallyhouse.plans.web.events import PAGE_HITS
from tallyhouse.plans.web.sql import IDLE_USER_ERASURE
from tallyhouse.plans.web.user_devices import USER_DEVICES
from tests.support import assert_rows_equal, query, stopping_at, write_sources

LAST_DAY = date(2023, 2, 5)
# (user_id, days before LAST_DAY). The latest hit is anonymous. Only user 1 is idle; all users share one device.
VISITS = [(1, 35), (1, 33), (1, 33), (2, 34), (2, 32), (3, 34), (3, 1), (None, 0)]
EXPECTED_REMAINING_HITS = (
    [(None, None)] * 3 + [("2", 7)] * 2 + [("3", 7)] * 2 + [(None, 7)]
)


@pytest.fixture
def visits_dir(spark, tmp_path):
    events = [
        {
            "user_id": user_id and Decimal(user_id),
            "device_id": 7,
            "event_time": f"{LAST_DAY - timedelta(days_ago)} 12:00:00",
        }
        for user_id, days_ago in VISITS
    ]
    return write_sources(tmp_path / "sources", web_events=events, devices=[(7, "Lynx")])


def find_files_with_user(warehouse, user_id):
    data_files = Path(warehouse.path).rglob("*.parquet")
    return [
        file
        for file in data_files
        if user_id in pq.ParquetFile(file).read(["user_id"])["user_id"].to_pylist()
    ]


def test_erasure_purges_user_from_files_and_is_idempotent(spark, visits_dir, warehouse):
    assert_rows_equal(
        idle_user_erasure(spark, visits_dir, warehouse.path),
        query(visits_dir, IDLE_USER_ERASURE),
    )
    hits = warehouse.table(PAGE_HITS)
    snapshots = warehouse.table(USER_DEVICES)
    assert_rows_equal(
        hits.read().select("user_id", "device_id"), EXPECTED_REMAINING_HITS
    )
    assert find_files_with_user(warehouse, "2") and not find_files_with_user(
        warehouse, "1"
    )

    versions = hits.version(), snapshots.version()
    rerun = erase_idle_users(hits, snapshots)
    assert (
        rerun.report.filter("rows_erased > 0").isEmpty() and not rerun.folders_to_remove
    )
    assert (hits.version(), snapshots.version()) == versions


@pytest.mark.parametrize(
    "stopped", [USER_DEVICES, PAGE_HITS], ids=lambda spec: spec.name
)
def test_retry_after_failure_completes_both_tables_and_lists_stale_folders(
    spark, visits_dir, warehouse, stopped
):
    with stopping_at(stopped.name, after=1):
        idle_user_erasure(spark, visits_dir, warehouse.path)
    hits = warehouse.table(PAGE_HITS)
    snapshots = warehouse.table(USER_DEVICES)
    stale_files = find_files_with_user(warehouse, "1")

    folders_to_remove = erase_idle_users(hits, snapshots).folders_to_remove
    assert_rows_equal(
        hits.read().select("user_id", "device_id"), EXPECTED_REMAINING_HITS
    )
    assert_rows_equal(snapshots.read().select("user_id").distinct(), [("2",), ("3",)])
    assert stale_files and sorted(find_files_with_user(warehouse, "1")) == sorted(
        stale_files
    )
    assert all(
        any(file.is_relative_to(folder) for folder in folders_to_remove)
        for file in stale_files
    )
    live_folders = [
        Path(folder)
        for table in (hits, snapshots)
        for day in table.periods()
        for folder in table.folders(day)
    ]
    assert not any(
        live_folder.is_relative_to(folder)
        for live_folder in live_folders
        for folder in folders_to_remove
    )
