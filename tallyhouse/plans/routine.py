"""Recurring incremental loads that run after a full warehouse rebuild. All of them are idempotent."""

from __future__ import annotations

from datetime import date

from tallyhouse.plans.films.actors import load_actors, repair_actors
from tallyhouse.plans.films.history import (
    ACTORS_HISTORY,
    advance_actor_history,
    restate_actor_history,
)
from tallyhouse.plans.league.player_careers import PLAYER_CAREERS, load_player_careers
from tallyhouse.plans.league.player_history import (
    PLAYERS_HISTORY,
    advance_player_history,
)
from tallyhouse.plans.league.player_states import load_player_states
from tallyhouse.plans.rebuild import CORE_SOURCES
from tallyhouse.plans.refresh import refresh_core_tables
from tallyhouse.plans.web.datelist_tables import DateListLoader
from tallyhouse.plans.web.events import PAGE_HITS, events_within
from tallyhouse.plans.web.hosts import hosts_loader
from tallyhouse.plans.web.user_devices import user_devices_loader
from tallyhouse.sources.raw import ACTOR_FILMS, DEVICES, GAMES, PLAYER_SEASONS, PLAYERS
from tallyhouse.sources.tables import MissingSnapshot, Warehouse


def _datelist_loaders(warehouse: Warehouse, source_dir: str) -> list[DateListLoader]:
    devices = DEVICES.read_verified(warehouse.spark, source_dir)
    return [user_devices_loader(warehouse, devices), hosts_loader(warehouse)]


def load_year(warehouse: Warehouse, source_dir: str, year: int) -> None:
    """Load one year into the actors table, then update its SCD history."""
    load_actors(warehouse, ACTOR_FILMS.read_verified(warehouse.spark, source_dir), year)
    advance_actor_history(warehouse, year)


def repair_years(warehouse: Warehouse, source_dir: str, since: date) -> None:
    """Merge credits loaded since the given date into the actors table's stored years and its latest SCD history."""
    credits = ACTOR_FILMS.read_verified(warehouse.spark, source_dir)
    repair_actors(warehouse, credits, since)
    restate_actor_history(
        warehouse, credits, warehouse.table(ACTORS_HISTORY).last_period(), since
    )


def load_season(warehouse: Warehouse, source_dir: str, season: int) -> None:
    """Load one season into the player lifecycle table, and into the careers and history tables if they exist."""
    player_seasons = PLAYER_SEASONS.read_verified(warehouse.spark, source_dir)
    load_player_states(warehouse, player_seasons, season)
    if warehouse.table(PLAYER_CAREERS).version():
        load_player_careers(warehouse, player_seasons, season)
    if warehouse.table(PLAYERS_HISTORY).version():
        advance_player_history(
            warehouse, PLAYERS.read_verified(warehouse.spark, source_dir), season
        )


def load_days(warehouse: Warehouse, source_dir: str, through: date) -> None:
    """Load all missing days up to ``through`` from the ingested page hits into the user and host date lists.

    A day is considered complete only after a hit from a later day has been ingested.
    """
    hits_table = warehouse.table(PAGE_HITS)
    if all(day <= through for day in hits_table.periods()):
        raise MissingSnapshot(
            f"{PAGE_HITS.name} has nothing after {through}, so that day is still open."
        )
    for loader in _datelist_loaders(warehouse, source_dir):
        loader.catch_up(hits_table.read(), through)


def repair_days(warehouse: Warehouse, source_dir: str, since: date) -> None:
    """Merge late-arriving page hits dated on or after ``since`` into the user and host date lists."""
    for loader in _datelist_loaders(warehouse, source_dir):
        loader.repair(events_within(warehouse.table(PAGE_HITS).read(), first_day=since))


def refresh(
    warehouse: Warehouse, source_dir: str, delivery_dir: str, name: str
) -> None:
    """Merge a delivery of new and late-arriving rows into all six core tables, once per ``name``.

    Lookup tables are read from ``source_dir`` and all other inputs from ``delivery_dir``.
    """
    spark, lookups = warehouse.spark, (DEVICES, GAMES)
    inputs = {
        spec: spec.read_verified(spark, source_dir if spec in lookups else delivery_dir)
        for spec in CORE_SOURCES
    }
    refresh_core_tables(warehouse, inputs, name)


ROUTINE_LOADS = (refresh, load_year, repair_years, load_season, load_days, repair_days)
