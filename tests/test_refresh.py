"""Tests that an incremental refresh matches a full rebuild of all six tables and reports the exact changes."""

import re
from collections import Counter
from datetime import date
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.operators.rollup import LEVEL_COLUMN, OVERALL_LABEL
from tallyhouse.operators.spine import closing_period
from tallyhouse.plans.films import sql as films_sql
from tallyhouse.plans.films.actors import ACTORS
from tallyhouse.plans.films.history import ACTORS_HISTORY
from tallyhouse.plans.league import sql as league_sql
from tallyhouse.plans.league.summary import NAMESAKES_COLUMN, POINTS_COLUMN, POINTS_WINS
from tallyhouse.plans.rebuild import CORE_TABLES, warehouse_rebuild
from tallyhouse.plans.refresh import (
    _refresh_actors,
    _refresh_datelists,
    summarise_delivery_changes,
    warehouse_refresh,
)
from tallyhouse.plans.web import sql as web_sql
from tallyhouse.plans.web.hosts import hosts_loader
from tallyhouse.sources.raw import ACTOR_FILMS, SOURCES
from tallyhouse.sources.specs import ConstraintViolation
from tallyhouse.sources.tables import DeliveryMarker
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    query,
    recording_jobs,
    recording_writes,
    collect_rows,
    collect_shuffle_stats,
    stopping_at,
    write_sources,
)

BACKFILL_QUERIES = (
    films_sql.ACTORS_CUMULATIVE_BACKFILL,
    films_sql.ACTORS_SCD_BACKFILL,
    web_sql.USER_DEVICES_BACKFILL,
    web_sql.HOSTS_BACKFILL,
    league_sql.PLAYER_STATE_BACKFILL,
    league_sql.POINTS_WINS_ROLLUP,
)
OLD_ROW_FILTERS = {
    "actor_films": "loaded_on < '2023-01-01'",
    "web_events": "received_at < '2023-01-01'",
    "game_details": "loaded_at < '2023-01-01'",
    "player_seasons": "season < 2022",
}


def write_filtered_sources(source_dir, output_dir, filters):
    output_dir.mkdir()
    for source in SOURCES:
        rows = query(
            source_dir, f"FROM {source.name} WHERE {filters.get(source.name, 'true')}"
        )
        pq.write_table(rows, source.path(str(output_dir)))
    return str(output_dir)


def assert_matches_backfill(warehouse, source_dir):
    for (spec, _), sql in zip(CORE_TABLES, BACKFILL_QUERIES):
        expected = query(source_dir, sql)
        assert_rows_equal(
            warehouse.table(spec).read().select(expected.column_names), expected
        )


def build_expected_report(old_dir, source_dir):
    def count_rows(rows, period_column):
        periods = (
            map(str, rows[period_column].to_pylist())
            if period_column
            else [None] * len(rows)
        )
        return Counter(zip(periods, map(repr, collect_rows(rows))))

    report = []
    for (spec, period_column), sql in zip(CORE_TABLES, BACKFILL_QUERIES):
        before, after = (
            count_rows(query(directory, sql), period_column)
            for directory in (old_dir, source_dir)
        )
        totals = [
            Counter(period for period, _ in row_counts.elements())
            for row_counts in (after, after - before, before - after)
        ]
        report += [
            (spec.name, period, *(total[period] for total in totals))
            for period in totals[0] | totals[2]
        ]
    return report


def test_retried_refresh_is_idempotent_and_matches_rebuild(
    spark, odd_dir, tmp_path, warehouse
):
    expected = build_expected_report(
        write_filtered_sources(odd_dir, tmp_path / "old", OLD_ROW_FILTERS), odd_dir
    )
    with stopping_at("actors", after=1):
        warehouse_refresh(spark, odd_dir, warehouse.path)
    for _ in range(2):
        assert_rows_equal(warehouse_refresh(spark, odd_dir, warehouse.path), expected)
        assert {warehouse.table(spec).version() for spec, _ in CORE_TABLES} == {2}
    assert_matches_backfill(warehouse, odd_dir)


def test_out_of_order_deliveries_populate_empty_warehouse(
    sample_dir, empty_dir, tmp_path, warehouse
):
    def refresh(bucket):
        filters = {name: f"hash({name}) % 2 = {bucket}" for name in OLD_ROW_FILTERS}
        delivery_args = [
            "--delivery-dir",
            write_filtered_sources(sample_dir, tmp_path / str(bucket), filters),
            "--name",
            str(bucket),
        ]
        main(
            [
                "refresh",
                "--source-dir",
                sample_dir,
                "--warehouse-dir",
                warehouse.path,
                *delivery_args,
            ]
        )

    with pytest.raises(SystemExit, match="rebuild"):
        refresh(2)
    main(
        [
            "run",
            "warehouse_refresh",
            "--source-dir",
            empty_dir,
            "--warehouse-dir",
            warehouse.path,
        ]
    )
    refresh(0)
    refresh(1)
    assert_matches_backfill(warehouse, sample_dir)


def test_rebuild_looks_up_closing_period_only_for_empty_tables(
    spark, tmp_path, warehouse
):
    # Synthetic data: the anonymous event populates the hosts table but leaves the user devices table empty.
    source_dir = write_sources(
        tmp_path / "sources",
        actor_films=[{"actorid": "a", "year": 2000}, {"year": 2003}],
        web_events=[{"host": "h", "event_time": "2023-01-05 00:00:00"}],
        player_seasons=[{"season": 2010}],
    )
    with mock.patch(
        "tallyhouse.plans.rebuild.closing_period", wraps=closing_period
    ) as closing_period_spy:
        warehouse_rebuild(spark, source_dir, warehouse.path)
    last_periods = [
        warehouse.table(spec).last_period()
        for spec, _ in CORE_TABLES
        if spec.period in spec.key
    ]
    assert last_periods == [2004, date(2023, 1, 6), date(2023, 1, 6), 2011]
    assert closing_period_spy.call_count == 2


def test_credit_with_null_actor_id_extends_snapshot_range(spark, warehouse):
    deliveries = [
        [],
        [{"actorid": "a", "year": 2000}] * 2,
        [{"year": 2002}, {"actorid": "undated"}],
    ]
    for index, rows in enumerate(deliveries):
        _refresh_actors(
            warehouse,
            make_df(spark, ACTOR_FILMS.schema, rows),
            DeliveryMarker(str(index)),
        )
    stored_df = (
        warehouse.table(ACTORS)
        .read()
        .select("actorid", "current_year", F.size("films"))
    )
    assert_rows_equal(stored_df, [("a", year, 2) for year in range(2000, 2004)])


@pytest.mark.parametrize(("last_day", "new_days"), [(2, []), (4, [4, 5])])
def test_stored_date_lists_are_read_once_per_delivery(
    spark, warehouse, last_day, new_days
):
    loader = hosts_loader(warehouse)
    jan_date = partial(date, 2023, 1)

    def apply_delivery(name, *events):
        visits = make_df(
            spark,
            "host string, event_date date",
            [(host, jan_date(day)) for host, day in events],
        )
        _refresh_datelists(
            loader,
            visits,
            closing_period(visits.select("event_date")),
            DeliveryMarker(name),
        )

    apply_delivery("empty")
    apply_delivery("first", ("idle", 2), ("repeated", 2), ("late", 2))
    with recording_writes() as written_dfs:
        apply_delivery(
            "second",
            ("repeated", 2),
            ("late", 1),
            ("late", 1),
            ("", 2),
            (None, last_day),
        )
    assert (
        sum(
            any(loader.table.path in file for file in df.inputFiles())
            for df in written_dfs
        )
        == 1
    )
    assert_rows_equal(
        loader.table.read_delivery("second")[1],
        [("late", [jan_date(1)], jan_date(1))]
        + [
            ("late", [jan_date(2), jan_date(1)], jan_date(day))
            for day in (2, 3, *new_days)
        ]
        + [("", [jan_date(2)], jan_date(day)) for day in (2, 3, *new_days)]
        + [
            (host, [jan_date(2)], jan_date(day))
            for host in ("idle", "repeated")
            for day in new_days
        ],
    )


def snapshots(spark, rows):
    records = [
        {"actorid": actor, "current_year": year, "films": [{"votes": votes}]}
        for actor, year, votes in rows
    ]
    return make_df(spark, ACTORS.schema, records)


def test_report_does_not_shuffle_arrays_unaffected_entities_or_new_periods(
    spark, warehouse
):
    table = warehouse.table(ACTORS)
    actor_ids = [str(i) for i in range(100)]
    table.replace(
        snapshots(
            spark, [(actor, year, 1) for actor in actor_ids for year in (2000, 2001)]
        )
    )
    updates = [
        ("0", 2001, 1),
        ("1", 2001, 2),
        ("new", 2001, 1),
        *((actor, 2002, 1) for actor in actor_ids),
    ]
    table.upsert(snapshots(spark, updates), DeliveryMarker("late"))
    report = summarise_delivery_changes(table, "current_year", "late")
    assert_rows_equal(
        report.drop("table_name"),
        [("2000", 100, 0, 0), ("2001", 101, 2, 1), ("2002", 100, 100, 0)],
    )
    assert all(
        "films" not in columns and row_count < 100
        for columns, row_count in collect_shuffle_stats(report)
    )


@pytest.mark.parametrize(("year", "added", "removed"), [(2001, 1, 2), (2002, 2, 3)])
def test_report_diffs_rebuilt_history(spark, warehouse, year, added, removed):
    def make_intervals(actors, as_of):
        rows = [
            {
                "actorid": actor,
                "start_date": 1999,
                "end_date": 2000,
                "current_year": as_of,
            }
            for actor in actors
        ]
        return make_df(spark, ACTORS_HISTORY.schema, rows)

    table = warehouse.table(ACTORS_HISTORY)
    table.replace(make_intervals("abc", 2001))
    table.replace(make_intervals("ad", year), DeliveryMarker("late"))
    assert_rows_equal(
        summarise_delivery_changes(table, "end_date", "late").drop("table_name"),
        [("2000", 2, added, removed)],
    )


def test_report_finds_revised_partitions_without_scanning(spark, warehouse):
    def make_intervals(*years):
        rows = [
            {"actorid": "a", "start_date": 1999, "current_year": year} for year in years
        ]
        return make_df(spark, ACTORS_HISTORY.schema, rows)

    table = warehouse.table(ACTORS_HISTORY)
    table.replace(make_intervals(2000, 2001), periods=[2002])
    table.replace(make_intervals(2001, 2002), DeliveryMarker("late"), periods=[2000])
    with recording_jobs(spark) as jobs:
        report = summarise_delivery_changes(table, "end_date", "late")
    assert not jobs and table.revised_partitions("late") == ["2001"]
    assert_rows_equal(report.drop("table_name"), [(None, 2, 1, 1)])


def test_report_matches_keys_and_rows_in_one_shuffle(spark, warehouse):
    def make_team_totals(*points):
        team = dict.fromkeys(POINTS_WINS.key, OVERALL_LABEL) | {LEVEL_COLUMN: "team"}
        rows = [
            team | {NAMESAKES_COLUMN: namesake_id, POINTS_COLUMN: total}
            for namesake_id, total in enumerate(points)
        ]
        return make_df(spark, POINTS_WINS.schema, rows)

    table = warehouse.table(POINTS_WINS)
    table.replace(make_team_totals(None, 2, 2))
    table.upsert(make_team_totals(2, 3), DeliveryMarker("late"))
    report = summarise_delivery_changes(table, None, "late")
    # The first of the same-named teams now has the second's previous values, so only one row counts as changed.
    assert_rows_equal(report.drop("table_name"), [(None, 3, 1, 1)])
    assert sum("row" in columns for columns, _ in collect_shuffle_stats(report)) == 1
    assert not re.search(r"HashAggregate\(keys=[^]]*row#", get_physical_plan(report))


def test_refresh_writes_snapshots_without_shuffling_film_arrays(spark, warehouse):
    credits = make_df(
        spark,
        ACTOR_FILMS.schema,
        [{"actorid": "a", "year": year} for year in (2000, 2002)],
    )
    with recording_writes() as written_dfs:
        _refresh_actors(warehouse, credits, DeliveryMarker("first"))
    assert warehouse.table(ACTORS).read().count() == 4
    assert not any(
        {"films", "current_year"} <= columns
        for columns, _ in collect_shuffle_stats(*written_dfs)
    )


@pytest.mark.parametrize(
    ("row", "problem"),
    [
        ({"actorid": "a"}, "repeated key"),
        ({}, "null key"),
        ({"actorid": "b", "quality_class": "odd"}, "unknown"),
    ],
)
def test_prepartitioned_rows_are_validated_before_commit(
    spark, warehouse, row, problem
):
    table = warehouse.table(ACTORS)
    valid_df, invalid_df = (
        make_df(spark, ACTORS.schema, [record | {"current_year": 2000}])
        for record in ({"actorid": "a"}, row)
    )
    with pytest.raises(ConstraintViolation, match=problem):
        table.upsert(valid_df.union(invalid_df), laid_out=True)
    assert table.version() == 0
