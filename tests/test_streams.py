"""Tests that streams match the batch result regardless of arrival order and recover from a failure before any write."""

import os
import random
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.league.box_scores import LINE_KEY
from tallyhouse.plans.web.sql import WEB_EVENTS_INGEST
from tallyhouse.sources.raw import DEVICES, GAMES, PLAYER_SEASONS, PLAYERS, WEB_EVENTS
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import actors, box_scores, datelists, players, sql
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    query,
    collect_sorted_rows,
    stopping_at,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes any given rows to a landing directory and runs a stream over all pending files."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream(stream, rows=None):
        if rows is not None:
            pq.write_table(
                rows, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
            )
        stream.start(str(landing_dir)).awaitTermination()

    return run_stream


def split_into_random_halves(source_dir, source):
    rows = query(source_dir, f"FROM {source.name}")
    shuffled_indices = random.Random(5).sample(range(rows.num_rows), rows.num_rows)
    return rows.take(shuffled_indices[::2]), rows.take(shuffled_indices[1::2])


def deliver_with_interruptions(deliver, stream, first_batch, second_batch, table_specs):
    """Deliver two batches, failing the second before each table write and again before Spark commits the batch."""

    def merge_then_fail(batch, delivery):
        stream.merge(batch, delivery)
        raise OSError("planned stop")

    deliver(stream, first_batch)
    for index, spec in enumerate(table_specs):
        with stopping_at(spec.name):
            deliver(stream, None if index else second_batch)
    with pytest.raises(StreamingQueryException, match="planned stop"):
        deliver(replace(stream, merge=merge_then_fail))
    deliver(stream)


@pytest.mark.parametrize(
    ("make", "lookups"),
    [
        (actors.actor_classes_stream, []),
        (datelists.user_devices_stream, [DEVICES]),
        (players.players_scd_stream, []),
    ],
)
def test_streams_using_state_store_do_not_read_tables(
    spark, odd_dir, warehouse, deliver, make, lookups
):
    stream = make(warehouse, *(lookup.read(spark, odd_dir) for lookup in lookups))
    with mock.patch.object(Table, "_read", side_effect=AssertionError):
        for batch in split_into_random_halves(odd_dir, stream.source):
            deliver(stream, batch)


def assert_one_input_row_per_key(result, source_dir):
    assert_rows_equal(
        result.select(*LINE_KEY),
        query(source_dir, f"SELECT DISTINCT {', '.join(LINE_KEY)} FROM game_details"),
    )
    assert set(collect_sorted_rows(result)) <= set(
        collect_sorted_rows(query(source_dir, "FROM game_details"))
    )


def test_dedup_emits_each_key_once(spark, source_dir):
    assert_one_input_row_per_key(
        box_scores.stream_game_details_dedup(spark, source_dir), source_dir
    )


def test_dedup_state_survives_restarts(odd_dir, warehouse, deliver):
    stream = box_scores.game_details_dedup_stream(warehouse)
    table = warehouse.table(box_scores.FIRST_SEEN_LINES)
    deliver_with_interruptions(
        deliver, stream, *split_into_random_halves(odd_dir, stream.source), [table.spec]
    )
    emitted_rows = collect_sorted_rows(table.read())
    deliver(stream, query(odd_dir, "FROM game_details"))
    assert collect_sorted_rows(table.read()) == emitted_rows
    assert_one_input_row_per_key(table.read(), odd_dir)
    assert os.listdir(
        warehouse.folder("streams", stream.name, "checkpoint", "state")
    ) == ["0"]


def test_day_is_published_after_later_day_arrives_and_corrected_by_late_data(
    warehouse, deliver
):
    stream = datelists.hosts_cumulated_stream(warehouse)
    published_table = warehouse.table(datelists.PUBLISHED_HOSTS)
    for host, day, expected in [
        ("h", 2, {}),
        (None, 4, {2: [2], 3: [2]}),
        ("h", 1, {1: [1], 2: [2, 1], 3: [2, 1]}),
    ]:
        deliver(
            stream,
            make_arrow_table(
                WEB_EVENTS.schema,
                [{"host": host, "event_time": f"2023-01-0{day} 12:00:00"}],
            ),
        )
        assert {
            today.day: [d.day for d in days]
            for _, days, today in collect_sorted_rows(published_table.read())
        } == expected


def test_file_is_processed_regardless_of_modification_time(
    odd_dir, tmp_path, warehouse, deliver
):
    stream = actors.actor_classes_stream(warehouse)
    first_batch, second_batch = split_into_random_halves(odd_dir, stream.source)
    deliver(stream, first_batch)
    pq.write_table(second_batch, tmp_path / "landing/old.parquet")
    os.utime(tmp_path / "landing/old.parquet", (10**9, 10**9))
    deliver(stream)
    assert warehouse.table(actors.ACTOR_CLASSES).version() == 2


def test_null_player_name_advances_season_for_all_players(warehouse, deliver):
    stream = players.player_state_stream(warehouse)
    states_table = warehouse.table(players.CURRENT_STATES)
    for record, expected in [
        ((None, 2001), []),
        (("Ann", 2000), [("Ann", 2000, 2000, "Retired", 2001)]),
        ((None, 2002), [("Ann", 2000, 2000, "Stayed Retired", 2002)]),
    ]:
        deliver(stream, make_arrow_table(PLAYER_SEASONS.schema, [record]))
        assert collect_sorted_rows(states_table.read()) == expected


def test_interrupted_replay_resumes_then_processes_new_files(
    spark, odd_dir, tmp_path, warehouse, deliver
):
    stream = actors.actor_classes_stream(warehouse)
    historical_rows, new_rows = split_into_random_halves(odd_dir, stream.source)
    pq.write_table(historical_rows, stream.source.path(str(tmp_path)))
    with stopping_at(actors.ACTOR_CLASSES.name, after=1):
        stream.replay(str(tmp_path))
    stream.replay(str(tmp_path))
    deliver(stream, new_rows)
    assert_rows_equal(
        actors.read_actor_classes(warehouse), query(odd_dir, sql.CURRENT_ACTOR_CLASSES)
    )


def split_into_files(source, rows, source_dir):
    output_dir = Path(source.path(str(source_dir)))
    output_dir.mkdir()
    for index in range(3):
        pq.write_table(
            rows.take(list(range(index, rows.num_rows, 3))),
            output_dir / f"part-{index}.parquet",
        )


def test_multi_file_source_is_replayed_without_copying(odd_dir, tmp_path, warehouse):
    stream = actors.actor_classes_stream(warehouse)
    table = warehouse.table(actors.ACTOR_CLASSES)
    split_into_files(stream.source, query(odd_dir, "FROM actor_films"), tmp_path)
    with stopping_at(table.spec.name, after=1):
        stream.replay(str(tmp_path))
    stream.replay(str(tmp_path))
    assert os.listdir(warehouse.folder("streams", stream.name)) == ["checkpoint"]
    assert table.version() == 3
    assert_rows_equal(
        actors.read_actor_classes(warehouse), query(odd_dir, sql.CURRENT_ACTOR_CLASSES)
    )


def test_partitioned_source_is_replayed_without_copying(
    spark, odd_dir, tmp_path, warehouse
):
    PLAYERS.read(spark, odd_dir).write.parquet(
        PLAYERS.path(str(tmp_path)), partitionBy="current_season"
    )
    assert_rows_equal(
        players.stream_players_scd(spark, str(tmp_path), warehouse.path),
        query(odd_dir, sql.PLAYER_CLASS_INTERVALS),
    )
    assert os.listdir(warehouse.folder("streams", players.PLAYER_RUNS.name)) == [
        "checkpoint"
    ]


def test_out_of_order_snapshots_produce_same_history(spark, odd_dir, tmp_path):
    split_into_files(PLAYERS, query(odd_dir, "FROM players"), tmp_path)
    assert_rows_equal(
        players.stream_players_scd(spark, str(tmp_path)),
        query(odd_dir, sql.PLAYER_CLASS_INTERVALS),
    )
