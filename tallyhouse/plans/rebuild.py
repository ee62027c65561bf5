"""Resumable full rebuild of the six core tables from the raw sources."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.scd import scd2_backfill
from tallyhouse.operators.spine import closing_period
from tallyhouse.plans.films.actors import ACTORS, CREDITS, build_tiled_actor_snapshots
from tallyhouse.plans.films.history import ACTOR_HISTORY_SPEC, ACTORS_HISTORY
from tallyhouse.plans.league.player_states import (
    PLAYER_STATES,
    build_tiled_player_states,
)
from tallyhouse.plans.league.summary import POINTS_WINS, rebuild_points_wins
from tallyhouse.plans.web.events import distinct_visits
from tallyhouse.plans.web.hosts import HOSTS, hosts_loader
from tallyhouse.plans.web.user_devices import USER_DEVICES, user_devices_loader
from tallyhouse.session import run_concurrently
from tallyhouse.sources import raw
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import DeliveryMarker, Table, Warehouse

CORE_SOURCES = (
    raw.ACTOR_FILMS,
    raw.WEB_EVENTS,
    raw.DEVICES,
    raw.PLAYER_SEASONS,
    raw.GAME_DETAILS,
    raw.GAMES,
)
# Each core table, paired with the period column whose range is reported.
CORE_TABLES = (
    (ACTORS, "current_year"),
    (ACTORS_HISTORY, "end_date"),
    (USER_DEVICES, "today_date"),
    (HOSTS, "today_date"),
    (PLAYER_STATES, "current_season"),
    (POINTS_WINS, None),
)


def _build_history_from_snapshots(actors_table: Table) -> DataFrame:
    """Build the SCD Type 2 history from the stored snapshots, excluding the last one, which postdates the credits."""
    return scd2_backfill(
        actors_table.read(),
        ACTOR_HISTORY_SPEC,
        as_of=max(actors_table.periods(), default=0) - 1,
    )


def _summarise_table(table: Table, period_column: str | None) -> DataFrame:
    period_expr = F.lit(None) if period_column is None else F.col(period_column)
    return table.read().agg(
        F.lit(table.spec.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(period_expr).cast("string").alias("first_period"),
        F.max(period_expr).cast("string").alias("last_period"),
    )


def rebuild_core_tables(
    warehouse: Warehouse,
    source_dfs: Mapping[raw.Source, DataFrame],
    get_marker: Callable[..., DeliveryMarker],
) -> None:
    """Build the six core tables from ``source_dfs``, skipping any that already have the marker for their sources."""

    def build_table(
        spec: TableSpec, build_df: Callable[[], DataFrame], *sources: raw.Source
    ) -> None:
        table = warehouse.table(spec)
        marker = get_marker(*sources)
        if table.has(marker):
            return
        if spec.period in spec.key:
            # Publish the closing period even if it is empty, since a refresh needs the source's high-water mark.
            table.replace_snapshots(
                build_df(), marker, lambda: closing_period(period_readers[sources[0]]())
            )
        else:
            table.replace(build_df(), marker)

    @cache
    def get_visits() -> DataFrame:
        return distinct_visits(source_dfs[raw.WEB_EVENTS])

    period_readers = {
        raw.ACTOR_FILMS: lambda: source_dfs[raw.ACTOR_FILMS].select("year"),
        raw.WEB_EVENTS: lambda: get_visits().select("event_date"),
        raw.PLAYER_SEASONS: lambda: source_dfs[raw.PLAYER_SEASONS].select("season"),
    }

    def build_film_tables() -> None:
        build_table(
            ACTORS,
            lambda: build_tiled_actor_snapshots(source_dfs[raw.ACTOR_FILMS]),
            raw.ACTOR_FILMS,
        )
        build_table(
            ACTORS_HISTORY,
            lambda: _build_history_from_snapshots(warehouse.table(ACTORS)),
            raw.ACTOR_FILMS,
        )
        build_table(CREDITS, lambda: source_dfs[raw.ACTOR_FILMS], raw.ACTOR_FILMS)

    def build_web_tables() -> None:
        user_loader = user_devices_loader(warehouse, source_dfs[raw.DEVICES])
        host_loader = hosts_loader(warehouse)
        build_table(
            USER_DEVICES,
            lambda: user_loader.tiled_snapshots(get_visits()),
            raw.WEB_EVENTS,
            raw.DEVICES,
        )
        build_table(
            HOSTS, lambda: host_loader.tiled_snapshots(get_visits()), raw.WEB_EVENTS
        )

    def build_league_tables() -> None:
        build_table(
            PLAYER_STATES,
            lambda: build_tiled_player_states(source_dfs[raw.PLAYER_SEASONS]),
            raw.PLAYER_SEASONS,
        )
        rebuild_points_wins(
            warehouse,
            source_dfs[raw.GAME_DETAILS],
            source_dfs[raw.GAMES],
            get_marker(raw.GAME_DETAILS, raw.GAMES),
        )

    run_concurrently(
        warehouse.spark, build_film_tables, build_web_tables, build_league_tables
    )


def warehouse_rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_id: str = "rebuild",
) -> DataFrame:
    """Rebuild the six core tables and return the row count and period range of each.

    Every source is validated against its declared schema before anything is written. Each table is
    published with a fingerprint of its source files, so a restart skips completed tables unless
    their sources have changed. Pass a new ``run_id`` to force a rebuild from unchanged sources.
    """
    raw.verify_sources(spark, source_dir, CORE_SOURCES)
    warehouse = Warehouse(spark, warehouse_dir)

    def get_marker(*sources: raw.Source) -> DeliveryMarker:
        return DeliveryMarker(
            " ".join(
                [run_id, *(source.fingerprint(spark, source_dir) for source in sources)]
            )
        )

    rebuild_core_tables(
        warehouse,
        {source: source.read(spark, source_dir) for source in CORE_SOURCES},
        get_marker,
    )
    return reduce(
        DataFrame.union,
        (
            _summarise_table(warehouse.table(spec), period_column)
            for spec, period_column in CORE_TABLES
        ),
    )
