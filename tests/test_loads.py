"""Test that incremental loads match a full rebuild, even when interrupted or rerun."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import sql as warehouse_sql
from tallyhouse.plans.films import sql as films_sql
from tallyhouse.plans.films.actors import (
    ACTORS,
    actors_late_repair,
    is_loaded_since,
    load_actors,
    repair_actors,
    seed_actors,
)
from tallyhouse.plans.films.history import (
    ACTORS_HISTORY,
    build_actor_history,
    actors_scd_increment,
    actors_scd_restatement,
    advance_actor_history,
    restate_actor_history,
)
from tallyhouse.plans.league import sql as league_sql
from tallyhouse.plans.league.box_scores import (
    BOX_SCORES,
    DELIVERY_CUTOFF,
    split_by_load_date,
    upsert_box_scores,
)
from tallyhouse.plans.league.player_careers import player_careers_backfill
from tallyhouse.plans.league.player_history import (
    players_scd_backfill,
    players_scd_increment,
)
from tallyhouse.plans.league.player_states import PLAYER_STATES, load_player_states
from tallyhouse.plans.league.summary import (
    NAMESAKES_COLUMN,
    POINTS_WINS,
    leaderboard_team_wins,
    rebuild_points_wins,
)
from tallyhouse.plans.league.summary_merge import merge_points_wins
from tallyhouse.plans.rebuild import CORE_TABLES, warehouse_rebuild
from tallyhouse.plans.routine import load_days, load_year, repair_years
from tallyhouse.plans.web import sql as web_sql
from tallyhouse.plans.web.events import PAGE_HITS_QUARANTINE, web_events_ingest
from tallyhouse.plans.web.host_months import (
    HOST_MONTHS,
    host_monthly_activity,
    load_host_month_day,
)
from tallyhouse.plans.web.hosts import hosts_loader
from tallyhouse.plans.web.user_devices import (
    user_devices_late_repair,
    user_devices_loader,
)
from tallyhouse.sources import raw
from tallyhouse.sources.tables import MissingSnapshot
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    query,
    collect_sorted_rows,
    stopping_at,
    write_sources,
)

LAST_DAY = date(2023, 1, 24)


def test_yearly_load_is_incremental_and_idempotent(spark, odd_dir, warehouse):
    credits_df = raw.ACTOR_FILMS.read(spark, odd_dir)
    actors_table = warehouse.table(ACTORS)
    seed_actors(warehouse, credits_df, 2021)
    seed_files = actors_table.read([2021]).inputFiles()
    for _ in range(2):
        load_actors(warehouse, credits_df.filter("year = 2022"), 2022)
        assert_rows_equal(
            actors_table.read([2022]), query(odd_dir, films_sql.ACTORS_YEARLY_LOAD)
        )
    assert actors_table.read([2021]).inputFiles() == seed_files


def test_initial_load_creates_table(spark, odd_dir, warehouse):
    load_player_states(warehouse, raw.PLAYER_SEASONS.read(spark, odd_dir), 2022)
    new_players_sql = "SELECT DISTINCT player_name, 'New' FROM player_seasons WHERE season = 2022 AND player_name IS NOT NULL"
    assert_rows_equal(
        warehouse.table(PLAYER_STATES).read().select("player_name", "season_state"),
        query(odd_dir, new_players_sql),
    )


def test_consecutive_scd_merges_recover_from_interruption(spark, odd_dir, warehouse):
    credits_df = raw.ACTOR_FILMS.read(spark, odd_dir)
    history_table = warehouse.table(ACTORS_HISTORY)
    actors_scd_increment(spark, odd_dir, warehouse.path, year=2021)
    with pytest.raises(MissingSnapshot, match="actors has no snapshot for 2022"):
        advance_actor_history(warehouse, 2022)

    load_actors(warehouse, credits_df, 2022)
    with stopping_at(history_table.spec.name):
        advance_actor_history(warehouse, 2022)
    assert history_table.periods() == [2020, 2021]
    for _ in range(2):
        advance_actor_history(warehouse, 2022)
        assert_rows_equal(
            history_table.read([2022]), query(odd_dir, films_sql.ACTORS_SCD_INCREMENT)
        )


def test_restated_history_matches_rebuild(spark, odd_dir, warehouse):
    credits_df = raw.ACTOR_FILMS.read(spark, odd_dir)
    changes_df = actors_scd_restatement(spark, odd_dir, warehouse.path)
    assert collect_sorted_rows(changes_df.select("change").distinct()) == [
        ("delete",),
        ("insert",),
        ("update",),
    ]
    assert (
        collect_sorted_rows(
            restate_actor_history(
                warehouse, credits_df, 2021, loaded_since=date(2022, 1, 1)
            )
        )
        == []
    )
    assert_rows_equal(
        warehouse.table(ACTORS_HISTORY).read(), build_actor_history(credits_df, 2021)
    )


def test_actor_repair_matches_rebuild_and_is_idempotent(spark, odd_dir, warehouse):
    changes_df = actors_late_repair(spark, odd_dir, warehouse.path)
    assert collect_sorted_rows(changes_df.select("change").distinct()) == [
        ("insert",),
        ("update",),
    ]
    expected = query(
        odd_dir,
        f"FROM ({films_sql.ACTORS_CUMULATIVE_BACKFILL}) WHERE current_year <= 2021",
    )
    assert_rows_equal(warehouse.table(ACTORS).read(), expected)
    repair_actors(warehouse, raw.ACTOR_FILMS.read(spark, odd_dir), date(2022, 1, 1))
    assert_rows_equal(warehouse.table(ACTORS).read(), expected)


def test_yearly_load_after_repair_includes_late_arriving_credits(
    spark, odd_dir, warehouse
):
    cutoff_date = date(2022, 1, 1)
    on_time_df = raw.ACTOR_FILMS.read(spark, odd_dir).filter(
        ~is_loaded_since(cutoff_date)
    )
    seed_actors(warehouse, on_time_df, 2021)
    warehouse.table(ACTORS_HISTORY).replace(build_actor_history(on_time_df, 2021))
    repair_years(warehouse, odd_dir, since=cutoff_date)
    load_year(warehouse, odd_dir, 2022)
    assert warehouse.table(ACTORS).periods() == [2021, 2022]
    assert_rows_equal(
        warehouse.table(ACTORS).read([2022]),
        query(odd_dir, films_sql.ACTORS_YEARLY_LOAD),
    )
    assert_rows_equal(
        warehouse.table(ACTORS_HISTORY).read([2022]),
        query(odd_dir, films_sql.ACTORS_SCD_INCREMENT),
    )


def test_catch_up_resumes_from_partially_written_day(spark, odd_dir, warehouse):
    events_df = raw.WEB_EVENTS.read(spark, odd_dir)
    loader = user_devices_loader(warehouse, raw.DEVICES.read(spark, odd_dir))
    days = [LAST_DAY - timedelta(days_ago) for days_ago in range(7, -1, -1)]
    with pytest.raises(MissingSnapshot):
        loader.catch_up(events_df, LAST_DAY)

    loader.seed(events_df, days[0])
    with stopping_at(loader.table.spec.name, after=3):
        loader.catch_up(events_df, LAST_DAY)
    assert loader.table.periods() == days[:4]

    committed_files = set(loader.table.read().inputFiles())
    assert loader.catch_up(events_df, LAST_DAY) == days[4:]
    assert loader.catch_up(events_df, LAST_DAY) == []
    assert committed_files < set(loader.table.read().inputFiles())
    assert_rows_equal(
        loader.table.read(days[1:]), query(odd_dir, web_sql.USER_DEVICES_CATCH_UP)
    )


def test_catch_up_reloads_trailing_inactive_day_after_rebuild(
    spark, odd_dir, warehouse
):
    events_df = raw.WEB_EVENTS.read(spark, odd_dir)
    loader = hosts_loader(warehouse)
    loader.rebuild(events_df.filter("event_time < '2023-01-10'"))
    assert loader.catch_up(events_df, date(2023, 1, 11)) == [
        date(2023, 1, 10),
        date(2023, 1, 11),
    ]
    assert_rows_equal(
        loader.table.read(),
        query(odd_dir, web_sql.host_snapshots_sql("today_date <= '2023-01-11'")),
    )


def test_user_devices_repair_matches_rebuild(spark, odd_dir, warehouse):
    user_devices_late_repair(spark, odd_dir, warehouse.path)
    loader = user_devices_loader(warehouse, raw.DEVICES.read(spark, odd_dir))
    assert collect_sorted_rows(loader.repair(raw.WEB_EVENTS.read(spark, odd_dir))) == []
    expected_sql = (
        f"FROM ({web_sql.USER_DEVICES_BACKFILL}) WHERE today_date <= '{LAST_DAY}'"
    )
    assert_rows_equal(loader.table.read(), query(odd_dir, expected_sql))


def test_repair_adds_no_snapshots_before_seed_date(spark, odd_dir, warehouse):
    events_df = raw.WEB_EVENTS.read(spark, odd_dir)
    loader = hosts_loader(warehouse)
    is_late = F.col("event_time").startswith("2023-01-07")
    loader.seed(events_df.filter(~is_late), date(2023, 1, 10))
    loader.repair(events_df.filter(is_late))
    assert_rows_equal(loader.table.read(), query(odd_dir, web_sql.HOSTS_DAILY_LOAD))


def test_daily_load_into_monthly_table_is_idempotent(spark, odd_dir, warehouse):
    rebuilt_df = host_monthly_activity(spark, odd_dir, warehouse.path)
    load_host_month_day(
        warehouse, raw.WEB_EVENTS.read(spark, odd_dir), date(2023, 1, 10)
    )
    assert_rows_equal(warehouse.table(HOST_MONTHS).read(), rebuilt_df)


def test_box_score_upserts_are_order_independent(spark, odd_dir, warehouse):
    earlier_df, later_df = split_by_load_date(
        raw.GAME_DETAILS.read(spark, odd_dir), DELIVERY_CUTOFF
    )
    table = warehouse.table(BOX_SCORES)
    upsert_box_scores(warehouse, later_df)
    rows_before_failure = collect_sorted_rows(table.read())
    with stopping_at(BOX_SCORES.name):
        upsert_box_scores(warehouse, earlier_df)
    assert collect_sorted_rows(table.read()) == rows_before_failure

    for batch_df in (earlier_df, later_df, earlier_df):
        upsert_box_scores(warehouse, batch_df)
        assert_rows_equal(table.read(), query(odd_dir, league_sql.LATEST_BOX_SCORES))


def test_summary_stays_consistent_across_interrupted_merges_and_rebuilds(
    spark, odd_dir, warehouse
):
    box_scores_df = raw.GAME_DETAILS.read(spark, odd_dir)
    games_df = raw.GAMES.read(spark, odd_dir)
    batch_col = F.pmod(F.hash(*box_scores_df.columns), F.lit(4))

    def merge_batch(batch_id):
        merge_points_wins(
            warehouse,
            box_scores_df.filter(batch_col == batch_id),
            games_df,
            f"part {batch_id}",
        )

    merge_batch(0)
    with stopping_at("points_wins_ledger"):
        rebuild_points_wins(warehouse, box_scores_df.filter(batch_col <= 1), games_df)
    with pytest.raises(MissingSnapshot, match="only in part"):
        merge_batch(2)
    rebuild_points_wins(warehouse, box_scores_df.filter(batch_col <= 1), games_df)
    with stopping_at("points_wins_ledger"):
        merge_batch(2)
    with pytest.raises(MissingSnapshot, match="only in part"):
        merge_batch(3)
    for batch_id in (2, 3, 2):
        merge_batch(batch_id)
    assert_rows_equal(
        warehouse.table(POINTS_WINS).read().drop(NAMESAKES_COLUMN),
        query(odd_dir, league_sql.POINTS_WINS_ROLLUP),
    )


def test_summary_merge_succeeds_after_warehouse_rebuild(
    spark, odd_dir, tmp_path, warehouse
):
    initial_dir = write_sources(
        tmp_path / "earlier", games=generate_edge_case_tables()["games"]
    )
    box_scores = query(odd_dir, "FROM game_details")
    pq.write_table(box_scores[10:], raw.GAME_DETAILS.path(initial_dir))
    batch_df = spark.createDataFrame(box_scores[:10], raw.GAME_DETAILS.schema)
    games_df = raw.GAMES.read(spark, odd_dir)
    leaderboard_team_wins(spark, initial_dir, warehouse.path)
    with pytest.raises(MissingSnapshot, match="rebuild"):
        merge_points_wins(warehouse, batch_df, games_df, "ten lines")
    warehouse_rebuild(spark, initial_dir, warehouse.path)
    merge_points_wins(warehouse, batch_df, games_df, "ten lines")
    assert_rows_equal(
        warehouse.table(POINTS_WINS).read().drop(NAMESAKES_COLUMN),
        query(odd_dir, league_sql.POINTS_WINS_ROLLUP),
    )


def test_scd_increment_extends_interval_of_unchanged_returning_player(spark, tmp_path):
    seasons = [
        ("Ann", 2019, "good"),
        ("Ann", 2022, "good"),
        ("Bo", 2020, "good"),
        ("Bo", 2022, "bad"),
    ]
    snapshots = [
        dict(zip(("player_name", "current_season", "scoring_class"), row))
        for row in seasons
    ]
    source_dir = write_sources(tmp_path, players=snapshots)
    merged_df = players_scd_increment(spark, source_dir)
    assert (
        collect_sorted_rows(merged_df)
        == collect_sorted_rows(players_scd_backfill(spark, source_dir))
        and merged_df.count() == 3
    )


def test_career_season_arrays_mostly_match_upstream_snapshots(spark, sample_dir):
    careers_df = player_careers_backfill(spark, sample_dir)
    upstream_df = raw.PLAYERS.read(spark, sample_dir)
    joined_df = careers_df.join(
        upstream_df.withColumnRenamed("seasons", "upstream"),
        ["player_name", "current_season"],
    )
    match_flags = collect_sorted_rows(
        joined_df.filter(F.size("upstream") > 1).select(
            F.col("seasons") == F.col("upstream")
        )
    )
    assert match_flags.count((True,)) > 0.75 * len(match_flags)


def test_ingest_handles_touched_added_and_replaced_files(
    spark, odd_dir, tmp_path, warehouse
):
    events = query(odd_dir, "FROM web_events")
    events_dir = Path(raw.WEB_EVENTS.path(str(tmp_path)))
    events_dir.mkdir()
    for name, num_rows, expected_total in [
        ("a", 30, 30),
        ("a", 30, 30),
        ("b", 10, 40),
        ("a", 5, 15),
    ]:
        pq.write_table(events[-num_rows:], events_dir / f"{name}.parquet")
        valid_df = web_events_ingest(spark, str(tmp_path), warehouse.path)
        assert (
            valid_df.count() + warehouse.table(PAGE_HITS_QUARANTINE).read().count()
            == expected_total
        )


def test_daily_load_rejects_latest_ingested_day_as_incomplete(
    spark, odd_dir, warehouse
):
    web_events_ingest(spark, odd_dir, warehouse.path)
    with pytest.raises(MissingSnapshot, match="still open"):
        load_days(warehouse, odd_dir, LAST_DAY)


def test_ingest_writes_every_row_exactly_once(spark, odd_dir, warehouse):
    with stopping_at("page_hits"):
        web_events_ingest(spark, odd_dir, warehouse.path)
    for _ in range(2):
        assert_rows_equal(
            web_events_ingest(spark, odd_dir, warehouse.path),
            query(odd_dir, web_sql.WEB_EVENTS_INGEST),
        )

    quarantine_df = warehouse.table(PAGE_HITS_QUARANTINE).read()
    rejected_sql = (
        f"WITH {web_sql.HITS_CTE} FROM web_events ANTI JOIN hits USING (event_time)"
    )
    assert_rows_equal(quarantine_df.drop("reason"), query(odd_dir, rejected_sql))
    reasons = dict(collect_sorted_rows(quarantine_df.select("event_time", "reason")))
    assert [
        reasons[event_time]
        for event_time in (None, "", "2023-01-05T10:00:00", "2023-02-30 10:15:00")
    ] == [
        "missing_time",
        "empty_time",
        "malformed_time",
        "impossible_time",
    ]


def versions(warehouse):
    return {spec.name: warehouse.table(spec).version() for spec, _ in CORE_TABLES}


def test_rebuild_resumes_and_refreshes_only_tables_with_changed_sources(
    spark, tmp_path, warehouse
):
    source_dir = write_sources(tmp_path / "sources", **generate_edge_case_tables())
    with stopping_at("actors"):
        warehouse_rebuild(spark, source_dir, warehouse.path)
    assert [name for name, version in versions(warehouse).items() if not version] == [
        "actors",
        "actors_history_scd",
    ]

    report_df = warehouse_rebuild(spark, source_dir, warehouse.path)
    assert_rows_equal(report_df, query(source_dir, warehouse_sql.WAREHOUSE_REBUILD))
    assert set(versions(warehouse).values()) == {1}
    assert_rows_equal(
        warehouse.table(ACTORS_HISTORY).read(),
        query(source_dir, films_sql.ACTORS_SCD_BACKFILL),
    )

    pq.write_table(
        query(source_dir, "FROM player_seasons WHERE season < 2020"),
        raw.PLAYER_SEASONS.path(source_dir),
    )
    warehouse_rebuild(spark, source_dir, warehouse.path)
    assert [name for name, version in versions(warehouse).items() if version > 1] == [
        "player_state_change"
    ]


def test_rebuild_writes_nothing_on_source_schema_mismatch(spark, tmp_path, warehouse):
    source_dir = write_sources(tmp_path / "sources")
    pq.write_table(
        query(source_dir, "SELECT 'phone' AS device_id"), raw.DEVICES.path(source_dir)
    )
    with pytest.raises(raw.SourceMismatch) as exc_info:
        warehouse_rebuild(spark, source_dir, warehouse.path)
    assert str(exc_info.value) == (
        "devices.device_id should be bigint but is string; devices.browser_type should be string but is missing"
    )
    assert not Path(warehouse.path).exists()
