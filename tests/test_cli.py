"""End-to-end CLI tests, from a full rebuild through incremental loads."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import jobs, streams
from tallyhouse.cli import main
from tallyhouse.plans.films import sql as films_sql
from tallyhouse.plans.films.history import ACTORS_HISTORY
from tallyhouse.plans.league import sql as league_sql
from tallyhouse.plans.league.player_careers import PLAYER_CAREERS
from tallyhouse.plans.league.player_history import PLAYERS_HISTORY
from tallyhouse.plans.league.player_states import PLAYER_STATES
from tallyhouse.plans.web import sql as web_sql
from tallyhouse.plans.web.hosts import HOSTS
from tallyhouse.plans.web.user_devices import REPORT_DAY, USER_DEVICES
from tallyhouse.sources.raw import SOURCES
from tallyhouse.streaming import sql as streaming_sql
from tallyhouse.streaming.box_scores import TEAM_TOTALS
from tests.support import assert_rows_equal, query


def test_incremental_loads_update_rebuilt_warehouse(odd_dir, tmp_path, warehouse):
    initial_load_filters = {
        "actor_films": "year <= 2021",
        "player_seasons": "season <= 2021",
        "players": "current_season <= 2021",
        "web_events": "event_time < '2023-01-09' AND (received_at < '2023-01-09' OR received_at IS NULL)",
    }
    for source in SOURCES:
        rows = query(
            odd_dir,
            f"FROM {source.name} WHERE {initial_load_filters.get(source.name, 'true')}",
        )
        pq.write_table(rows, source.path(str(tmp_path)))
    for job in ("warehouse_rebuild", "player_careers_backfill", "players_scd_backfill"):
        main(
            [
                "run",
                job,
                "--source-dir",
                str(tmp_path),
                "--warehouse-dir",
                warehouse.path,
            ]
        )

    dir_args = ["--source-dir", odd_dir, "--warehouse-dir", warehouse.path]
    main(["load-year", *dir_args, "--year", "2022"])
    main(["load-season", *dir_args, "--season", "2022"])
    with pytest.raises(SystemExit, match="still open"):
        main(["load-days", *dir_args, "--through", "2023-01-10"])
    main(["run", "web_events_ingest", *dir_args])
    main(["load-days", *dir_args, "--through", "2023-01-10"])
    main(["repair-days", *dir_args, "--since", "2022-11-01"])

    assert_rows_equal(
        warehouse.table(ACTORS_HISTORY).read([2022]),
        query(odd_dir, films_sql.ACTORS_SCD_INCREMENT),
    )
    assert_rows_equal(
        warehouse.table(PLAYER_STATES).read([2022]),
        query(odd_dir, league_sql.PLAYER_STATE_SEASON_LOAD),
    )
    assert_rows_equal(
        warehouse.table(PLAYER_CAREERS).read([2022]),
        query(odd_dir, league_sql.PLAYER_CAREERS_SEASON_LOAD),
    )
    assert_rows_equal(
        warehouse.table(PLAYERS_HISTORY).read([2022]),
        query(odd_dir, league_sql.PLAYERS_SCD_INCREMENT),
    )
    assert_rows_equal(
        warehouse.table(USER_DEVICES).read([REPORT_DAY]),
        query(odd_dir, web_sql.USER_DEVICES_DAILY_LOAD),
    )
    assert_rows_equal(
        warehouse.table(HOSTS).read(),
        query(odd_dir, web_sql.host_snapshots_sql("today_date <= '2023-01-10'")),
    )


def test_run_accepts_job_options_and_writes_output(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "season_top_scorers",
            "--source-dir",
            odd_dir,
            "--top",
            "1",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    top_scorers_sql = f"FROM ({league_sql.SEASON_TOP_SCORERS}) WHERE place = 1"
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "top")), query(odd_dir, top_scorers_sql)
    )


def test_stream_reads_lookup_tables_from_source_dir(odd_dir, tmp_path, warehouse):
    landing_dir, game_details = tmp_path / "landing", query(
        odd_dir, "FROM game_details"
    )
    landing_dir.mkdir()
    pq.write_table(game_details[:300], landing_dir / "first.parquet")
    pq.write_table(game_details[300:], landing_dir / "second.parquet")
    dir_args = [
        "--landing-dir",
        str(landing_dir),
        "--source-dir",
        odd_dir,
        "--warehouse-dir",
        warehouse.path,
    ]
    main(["stream", "team_totals", *dir_args, "--files-per-batch", "1"])
    assert warehouse.table(TEAM_TOTALS).version() == 2
    assert_rows_equal(
        warehouse.table(TEAM_TOTALS).read(),
        query(odd_dir, streaming_sql.TEAM_SEASON_TOTALS),
    )


@pytest.mark.parametrize(("command", "names"), [("run", jobs), ("stream", streams)])
def test_help_lists_all_jobs_and_streams(capsys, command, names):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert set(names()) <= set(capsys.readouterr().out.split())
