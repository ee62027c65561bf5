"""Incremental refresh of the six core tables from one delivery of new and late-arriving source rows.

In a snapshot table, entities in the delivery are recomputed from the earliest affected period, and all other
entities are carried forward into any newly added periods. No other rows are written.
Each table records the delivery when it is published, so a restart or replay skips tables that already have it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.periods import Period, period_range
from tallyhouse.operators.datelists import (
    changed_datelists,
    collect_datelists,
    tiled_datelist_backfill,
)
from tallyhouse.operators.joins import build_key_filter, lookup_join
from tallyhouse.operators.lifecycle import lifecycle_backfill
from tallyhouse.operators.spine import closing_period
from tallyhouse.plans.films.actors import (
    ACTORS,
    CREDITS,
    FILMOGRAPHY_SPEC,
    build_tiled_actor_snapshots,
)
from tallyhouse.plans.films.history import ACTORS_HISTORY, build_actor_history
from tallyhouse.plans.league.player_states import (
    PLAYER_LIFECYCLE_SPEC,
    PLAYER_STATES,
    SEASON_STATE_LABELS,
)
from tallyhouse.plans.league.summary import NAMESAKES_COLUMN
from tallyhouse.plans.league.summary_merge import merge_points_wins
from tallyhouse.plans.rebuild import CORE_SOURCES, CORE_TABLES, rebuild_core_tables
from tallyhouse.plans.web.datelist_tables import DateListLoader
from tallyhouse.plans.web.events import distinct_visits
from tallyhouse.plans.web.hosts import HOSTS, hosts_loader
from tallyhouse.plans.web.user_devices import USER_DEVICES, user_devices_loader
from tallyhouse.scratch import release_staged, stage
from tallyhouse.session import run_concurrently
from tallyhouse.sources import raw
from tallyhouse.sources.tables import DeliveryMarker, MissingSnapshot, Table, Warehouse


def _resolve_end_period(
    table: Table, closing_periods: list[Period], marker: DeliveryMarker
) -> Period | None:
    """Return the table's end period after the delivery, or None if it is already applied or is recorded here as empty."""
    if table.has(marker):
        return None
    end_period = max([*table.periods(), *closing_periods], default=None)
    if end_period is None:
        table.upsert(table.spec.empty(table.spark), marker)
    return end_period


def _upsert_entities(
    table: Table,
    delivery_df: DataFrame,
    marker: DeliveryMarker,
    rebuild_snapshots: Callable[..., DataFrame],
    inactive_values: dict[str, Column],
) -> None:
    """Upsert the snapshot rows affected by a delivery. ``delivery_df`` holds its key and period columns, in that order.

    ``rebuild_snapshots`` recomputes the given keys, each from its ``since`` up to an end period. Every key is inactive
    in the last stored period, so unaffected keys are carried forward from there with ``inactive_values``.
    """
    if table.has(marker):
        return
    (key_column, period_column), snapshot_period = delivery_df.columns, F.col(
        table.spec.period
    )
    # Rows with a null key affect no entity, but they still count towards the table's end period.
    period_ranges_df = stage(
        delivery_df.groupBy(key_column).agg(
            F.min(period_column).alias("since"), F.max(period_column).alias("latest")
        )
    )
    if (
        end_period := _resolve_end_period(
            table, closing_period(period_ranges_df.select("latest")), marker
        )
    ) is None:
        return
    affected_df = period_ranges_df.drop("latest").dropna()
    rebuilt_df = rebuild_snapshots(affected_df, end_period)
    unaffected_df = table.read(
        last for last in table.periods()[-1:] if last < end_period
    ).join(affected_df, key_column, "left_anti")
    carried_forward_df = unaffected_df.withColumn(
        table.spec.period,
        F.explode(period_range(snapshot_period + 1, F.lit(end_period))),
    )
    upsert_dfs = (
        df.select(table.spec.columns)
        for df in (rebuilt_df, carried_forward_df.withColumns(inactive_values))
    )
    table.upsert(DataFrame.union(*upsert_dfs), marker, [end_period], laid_out=True)


def _refresh_actors(
    warehouse: Warehouse, delivery_df: DataFrame, marker: DeliveryMarker
) -> None:
    credits_table, actors_table, history_table = map(
        warehouse.table, (CREDITS, ACTORS, ACTORS_HISTORY)
    )

    def rebuild_snapshots(affected_df: DataFrame, end_year: int) -> DataFrame:
        credits_df = lookup_join(
            credits_table.read_for(affected_df, "actorid"), affected_df, ["actorid"]
        )
        # Pass ``since`` through as an attribute; joining it to the snapshots would shuffle their film arrays.
        spec_with_since = replace(
            FILMOGRAPHY_SPEC, attributes=(*FILMOGRAPHY_SPEC.attributes, "since")
        )
        return build_tiled_actor_snapshots(
            stage(credits_df), end_year, spec_with_since
        ).filter(F.col("current_year") >= F.col("since"))

    credits_table.append(delivery_df, marker)
    _upsert_entities(
        actors_table,
        delivery_df.select("actorid", "year"),
        marker,
        rebuild_snapshots,
        {"is_active": F.lit(False)},
    )
    if not history_table.has(marker):
        # Every SCD interval stores the latest year, so this small table is fully rebuilt.
        history_table.replace(build_actor_history(credits_table.read()), marker)


def _refresh_player_states(
    warehouse: Warehouse, delivery_df: DataFrame, marker: DeliveryMarker
) -> None:
    states_table = warehouse.table(PLAYER_STATES)
    new_seasons_df = delivery_df.select("player_name", "season")

    def rebuild_snapshots(affected_df: DataFrame, end_season: int) -> DataFrame:
        existing_seasons_df = states_table.read_for(affected_df, "player_name").select(
            "player_name", "last_active_season"
        )
        rebuilt_df = lifecycle_backfill(
            new_seasons_df.union(existing_seasons_df), PLAYER_LIFECYCLE_SPEC, end_season
        )
        return lookup_join(
            rebuilt_df,
            affected_df,
            ["player_name"],
            "left_semi",
            F.col("current_season") >= F.col("since"),
        )

    _upsert_entities(
        states_table,
        new_seasons_df,
        marker,
        rebuild_snapshots,
        {"season_state": F.lit(SEASON_STATE_LABELS.dormant)},
    )


def _refresh_datelists(
    loader: DateListLoader,
    visits_df: DataFrame,
    closing_periods: list[Period],
    marker: DeliveryMarker,
) -> None:
    table, spec = loader.table, loader.spec
    if (end_date := _resolve_end_period(table, closing_periods, marker)) is None:
        return
    last_stored_date = max(table.periods(), default=end_date)
    existing_df = table.read([last_stored_date])
    incoming_df = collect_datelists(loader.activity(visits_df), spec)
    # Unchanged date lists are only needed for newly added days.
    datelists_df = stage(
        changed_datelists(
            existing_df, incoming_df, spec, keep_others=last_stored_date < end_date
        )
    )
    start_date = F.least("first_added", F.lit(last_stored_date) + 1)
    table.upsert(
        tiled_datelist_backfill(datelists_df, spec, end_date, start_date),
        marker,
        [end_date],
    )
    release_staged(datelists_df)


def refresh_core_tables(
    warehouse: Warehouse, source_dfs: Mapping[raw.Source, DataFrame], delivery: str
) -> None:
    """Apply new rows to the six core tables, once per ``delivery``, with the same result as a full rebuild.

    ``source_dfs`` holds each source's delivered rows, plus the full ``devices`` and ``games`` lookup tables. Raises
    ``MissingSnapshot`` unless the warehouse was rebuilt and has since been updated only by completed refreshes.
    """
    # Each of these tables records one feed for the rebuild, one per refresh, and one for any other kind of load.
    synced_specs = (CREDITS, ACTORS, USER_DEVICES, HOSTS, PLAYER_STATES)
    feed_counts = {
        len(warehouse.table(spec).feeds() - {delivery}) for spec in synced_specs
    }
    if len(feed_counts) > 1 or 0 in feed_counts:
        raise MissingSnapshot(
            "The tables are not in step; finish the last refresh, or rebuild under a new run id."
        )
    visits_df = distinct_visits(source_dfs[raw.WEB_EVENTS])
    marker = DeliveryMarker(delivery)
    closing_dates = closing_period(visits_df.select("event_date"))
    run_concurrently(
        warehouse.spark,
        lambda: _refresh_actors(warehouse, source_dfs[raw.ACTOR_FILMS], marker),
        lambda: _refresh_datelists(
            user_devices_loader(warehouse, source_dfs[raw.DEVICES]),
            visits_df,
            closing_dates,
            marker,
        ),
        lambda: _refresh_datelists(
            hosts_loader(warehouse), visits_df, closing_dates, marker
        ),
        lambda: _refresh_player_states(
            warehouse, source_dfs[raw.PLAYER_SEASONS], marker
        ),
        lambda: merge_points_wins(
            warehouse, source_dfs[raw.GAME_DETAILS], source_dfs[raw.GAMES], delivery
        ),
    )


def _in_overlapping_period(table: Table, delivery: str) -> Column:
    """Return whether a row's period has both existing and delivered rows. Always true for a table without periods."""
    if table.spec.period is None:
        return F.lit(True)
    return (
        F.col(table.spec.period).cast("string").isin(table.revised_partitions(delivery))
    )


def summarise_delivery_changes(
    table: Table, group_column: str | None, delivery: str
) -> DataFrame:
    """Return the delivery's ``rows_added``, ``rows_removed`` and resulting ``row_count`` per ``group_column`` value.

    An updated row counts as both added and removed. Only rows that the delivery wrote or replaced are diffed, and only
    in periods with both existing and delivered rows. Rows in other periods cannot match, so they are just counted.
    """
    spec, (before_df, written_df) = table.spec, table.read_delivery(delivery)
    period = (
        (F.col(group_column) if group_column else F.lit(None))
        .cast("string")
        .alias("period")
    )
    row_hash = F.unhex(
        F.sha2(
            F.to_json(
                F.struct(*(name for name in spec.columns if name != NAMESAKES_COLUMN))
            ),
            256,
        )
    )
    is_overlapping = _in_overlapping_period(table, delivery)

    def select_rows_to_diff(df: DataFrame, sign: int) -> DataFrame:
        return df.filter(is_overlapping).select(
            *spec.key, period, row_hash.alias("row"), F.lit(sign).alias("balance")
        )

    def select_rows_to_count(df: DataFrame, sign: int) -> DataFrame:
        return df.filter(~is_overlapping).select(period, F.lit(sign).alias("balance"))

    if spec is ACTORS_HISTORY:
        # This table is fully overwritten, so any previous row that is not diffed has been removed.
        baseline_df = before_df.select(
            period,
            F.lit(1).alias("earlier"),
            F.when(~is_overlapping, -1).alias("balance"),
        )
        grouped_by_hash = (
            select_rows_to_diff(written_df, 1)
            .union(select_rows_to_diff(before_df, -1))
            .groupBy("period", "row")
        )
        net_changes_df = grouped_by_hash.agg(F.sum("balance").alias("balance")).drop(
            "row"
        )
    else:
        baseline_df = before_df.select(period, F.lit(1).alias("earlier"))
        candidates_df = build_key_filter(
            written_df.filter(is_overlapping), spec.key[0]
        )(before_df)
        # Rows with the same key or the same hash share these columns, so one shuffle serves both windows.
        partition_columns = [name for name in spec.key if name != NAMESAKES_COLUMN]
        hash_window = Window.partitionBy(*partition_columns, "row").orderBy("row")
        net_changes_df = (
            select_rows_to_diff(written_df, 1)
            .union(select_rows_to_diff(candidates_df, -1))
            .repartition(*partition_columns)
            .withColumn(
                "is_written", F.max("balance").over(Window.partitionBy(*spec.key)) > 0
            )
            .filter("is_written")
            .withColumns(
                {
                    "balance": F.sum("balance").over(hash_window),
                    "copy": F.row_number().over(hash_window),
                }
            )
            .filter(F.col("copy") == 1)
            .select("period", "balance")
        )
    return (
        baseline_df.unionByName(
            net_changes_df.union(select_rows_to_count(written_df, 1)),
            allowMissingColumns=True,
        )
        .groupBy(F.lit(spec.name).alias("table_name"), "period")
        .agg(
            F.sum(F.zeroifnull("earlier") + F.zeroifnull("balance")).alias("row_count"),
            F.sum(F.greatest("balance", F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-F.col("balance"), F.lit(0))).alias("rows_removed"),
        )
    )


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = date(2023, 1, 1),
    season: int = 2022,
) -> DataFrame:
    """Rebuild from the rows before ``cutoff`` and ``season``, apply the rest incrementally, and report the changes."""
    raw.verify_sources(spark, source_dir, CORE_SOURCES)
    warehouse = Warehouse(spark, warehouse_dir)
    delivery = f"since {cutoff} and {season}"
    initial_dfs = {source: source.read(spark, source_dir) for source in CORE_SOURCES}
    incremental_dfs = dict(initial_dfs)
    cutoff_ts = F.lit(cutoff).cast("timestamp_ntz")
    for source in (
        raw.ACTOR_FILMS,
        raw.WEB_EVENTS,
        raw.GAME_DETAILS,
        raw.PLAYER_SEASONS,
    ):
        is_before_cutoff = (
            F.col(source.arrival)
            < (season if source is raw.PLAYER_SEASONS else cutoff_ts)
        ).eqNullSafe(True)
        initial_dfs[source], incremental_dfs[source] = initial_dfs[source].filter(
            is_before_cutoff
        ), incremental_dfs[source].filter(~is_before_cutoff)
    if not any(
        warehouse.table(spec).has(DeliveryMarker(delivery)) for spec, _ in CORE_TABLES
    ):
        rebuild_core_tables(
            warehouse,
            initial_dfs,
            lambda *_: DeliveryMarker(f"before {cutoff} and {season}"),
        )
    refresh_core_tables(warehouse, incremental_dfs, delivery)
    return reduce(
        DataFrame.union,
        (
            summarise_delivery_changes(warehouse.table(spec), period_column, delivery)
            for spec, period_column in CORE_TABLES
        ),
    )
