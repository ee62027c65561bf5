"""Data retention enforcement: erase idle users from the stored page hits and snapshots."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.plans.web.events import PAGE_HITS, to_page_hits
from tallyhouse.plans.web.user_devices import user_devices_loader
from tallyhouse.scratch import release_staged, stage
from tallyhouse.sources.raw import DEVICES, WEB_EVENTS
from tallyhouse.sources.tables import Table, Warehouse

RETENTION_DAYS = 32

_log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """Counts per table and day, plus unpublished directories from earlier runs that may still contain erased IDs."""

    report: DataFrame
    folders_to_remove: list[str]


def find_idle_users(
    hits_table: Table, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return users whose last hit is more than ``retention_days`` before the latest stored day."""
    latest_day = F.lit(max(hits_table.periods(), default=None)).cast("date")
    last_seen = (
        hits_table.read()
        .filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.max("event_date").alias("day"))
    )
    return last_seen.filter(F.datediff(latest_day, "day") > retention_days).select(
        "user_id"
    )


def _delete_idle_rows(marked: DataFrame) -> DataFrame:
    return marked.filter(F.isnull("is_idle"))


def _anonymise_idle_rows(marked: DataFrame) -> DataFrame:
    return marked.withColumns(
        {
            name: F.when(F.isnull("is_idle"), F.col(name))
            for name in ("user_id", "device_id")
        }
    )


def _erase_from_table(
    table: Table,
    label: str,
    idle_users: DataFrame,
    erase_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite the partitions containing ``idle_users`` in one commit, and return daily erased and remaining counts."""
    day = F.col(table.spec.period).alias("day")
    marked = lookup_join(table.read(), idle_users, ["user_id"], "left")
    erased_counts = stage(
        marked.groupBy(day).agg(F.count("is_idle").alias("rows_erased"))
    )
    if affected_days := [
        row.day for row in erased_counts.filter(F.col("rows_erased") > 0).collect()
    ]:
        table.replace_periods(
            erase_fn(
                lookup_join(table.read(affected_days), idle_users, ["user_id"], "left")
            ),
            affected_days,
        )
    agg_exprs = {"rows_left": F.count("*"), "users_left": F.count_distinct("user_id")}
    remaining_counts = (
        table.read()
        .groupBy(day)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return (
        erased_counts.join(remaining_counts, "day", "left")
        .select(F.lit(label).alias("table_name"), "*")
        .fillna(0, list(agg_exprs))
    )


def erase_idle_users(
    hits_table: Table, snapshots_table: Table, retention_days: int = RETENTION_DAYS
) -> ErasureResult:
    """Delete idle users' snapshot rows, and anonymise their hits by nulling ``user_id`` and ``device_id``.

    Snapshots are deleted first so that, until the hits are anonymised, a retry after a failure finds the same
    users and completes the erasure. Nothing is written if there are no users to erase. The report has one row
    per table and non-empty day, with ``rows_erased`` (by this run), ``rows_left`` and ``users_left``.

    Superseded files are purged if they were written through these two ``Table`` instances. Files from earlier
    runs are only listed, and the erasure is not complete on disk until their owner deletes them.
    """
    idle_users = stage(find_idle_users(hits_table, retention_days))
    try:
        idle_lookup = broadcast_if_small(idle_users.withColumn("is_idle", F.lit(True)))
        snapshots_report = _erase_from_table(
            snapshots_table, snapshots_table.spec.name, idle_lookup, _delete_idle_rows
        )
        hits_report = _erase_from_table(
            hits_table, "accepted_events", idle_lookup, _anonymise_idle_rows
        )
    finally:
        release_staged(idle_users)
    return ErasureResult(
        hits_report.union(snapshots_report),
        snapshots_table.purge_own_loads() + hits_table.purge_own_loads(),
    )


def idle_user_erasure(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Erase users idle for more than 32 days from the stored hits and snapshots, and return a per-day report.

    Missing tables are fully loaded first. Directories from earlier runs are logged for removal
    (see ``erase_idle_users``). The raw source and the quarantine table are not modified.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    hits_table = warehouse.table(PAGE_HITS)
    loader = user_devices_loader(warehouse, DEVICES.read(spark, source_dir))
    if not hits_table.version():
        hits_table.replace(to_page_hits(WEB_EVENTS.read(spark, source_dir)))
    if not loader.table.version():
        loader.rebuild(hits_table.read())
    result = erase_idle_users(hits_table, loader.table)
    for folder in result.folders_to_remove:
        _log.warning(
            "Remove %s to complete the erasure; an earlier run wrote it.", folder
        )
    return result.report
