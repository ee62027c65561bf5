"""Tests on small synthetic datasets with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.rollup import leaderboard
from tallyhouse.operators.scd import (
    HistorySpec,
    find_history_violations,
    scd2_classify,
    scd2_step,
)
from tallyhouse.plans.films.actors import build_actor_snapshots
from tallyhouse.plans.films.history import build_actor_history, actors_scd_increment
from tallyhouse.plans.league import summary
from tallyhouse.plans.league.player_states import build_player_states
from tallyhouse.plans.web.hosts import hosts_loader
from tallyhouse.plans.web.user_devices import user_devices_loader
from tallyhouse.sources import raw
from tests.support import assert_rows_equal, make_df, collect_rows, collect_sorted_rows

TIER_HISTORY_SPEC = HistorySpec(
    ("id",),
    "year",
    tracked=("tier", "active"),
    start="first",
    end="last",
    attributes=("name",),
)
INTERVAL_SCHEMA = (
    "id string, name string, tier string, active boolean, first int, last int"
)


@pytest.fixture
def credits(spark):
    rows = [
        ("a1", "Ann", 2000, "f1", 9.0),
        ("a1", "Ann", 2000, "f2", 8.0),
        ("a1", "Ann", 2002, "f3", 7.0),
        ("a2", "Bo", 2001, "f4", 8.0),
        ("a2", "Bob", 2002, "f5", None),
        ("a3", "Ann", 2002, "f6", 6.0),
        ("a4", "Cy", 2000, "f7", None),
        ("a4", None, 2001, "f8", 7.5),
    ]
    return make_df(
        spark, raw.ACTOR_FILMS.schema, [(*row[:4], None, None, row[4]) for row in rows]
    )


def test_snapshots_forward_fill_films_and_class_for_inactive_years(credits):
    snapshots = build_actor_snapshots(credits).select(
        "actorid", "current_year", "films.filmid", "quality_class", "is_active"
    )
    assert collect_sorted_rows(snapshots) == [
        ("a1", 2000, ["f2", "f1"], "star", True),
        ("a1", 2001, ["f2", "f1"], "star", False),
        ("a1", 2002, ["f3", "f2", "f1"], "average", True),
        ("a1", 2003, ["f3", "f2", "f1"], "average", False),
        ("a2", 2001, ["f4"], "good", True),
        ("a2", 2002, ["f5", "f4"], "good", True),
        ("a2", 2003, ["f5", "f4"], "good", False),
        ("a3", 2002, ["f6"], "bad", True),
        ("a3", 2003, ["f6"], "bad", False),
        ("a4", 2000, ["f7"], None, True),
        ("a4", 2001, ["f8", "f7"], "good", True),
        ("a4", 2002, ["f8", "f7"], "good", False),
        ("a4", 2003, ["f8", "f7"], "good", False),
    ]


def test_history_is_keyed_by_actor_id_and_does_not_track_name_changes(credits):
    assert_rows_equal(
        build_actor_history(credits),
        [
            ("a1", "Ann", "star", True, 2000, 2000, 2002),
            ("a1", "Ann", "star", False, 2001, 2001, 2002),
            ("a1", "Ann", "average", True, 2002, 2002, 2002),
            ("a2", "Bob", "good", True, 2001, 2002, 2002),
            ("a3", "Ann", "bad", True, 2002, 2002, 2002),
            ("a4", "Cy", None, True, 2000, 2000, 2002),
            ("a4", "Cy", "good", True, 2001, 2001, 2002),
            ("a4", "Cy", "good", False, 2002, 2002, 2002),
        ],
    )


def test_scd2_merge_handles_all_change_types(spark):
    current_rows = [
        (id_, "old", None, True, 3, 4) for id_ in ("same", "tier", "flag", "gone")
    ]
    history = make_df(
        spark, INTERVAL_SCHEMA, [*current_rows, ("back", "old", None, True, 1, 2)]
    )
    incoming_rows = [
        ("same", None, True),
        ("tier", "top", True),
        ("flag", None, False),
        ("back", None, True),
    ]
    schema = "id string, tier string, active boolean, name string, year int"
    snapshot = make_df(spark, schema, [(*row, "new", 5) for row in incoming_rows])

    assert collect_sorted_rows(
        scd2_classify(history, snapshot, TIER_HISTORY_SPEC, 5).select("id", "status")
    ) == [
        ("back", "historical"),
        ("back", "new"),
        ("flag", "changed"),
        ("gone", "missing"),
        ("same", "unchanged"),
        ("tier", "changed"),
    ]
    assert_rows_equal(
        scd2_step(history, snapshot, TIER_HISTORY_SPEC, 5),
        [
            ("same", "new", None, True, 3, 5, 5),
            ("tier", "old", None, True, 3, 4, 5),
            ("tier", "new", "top", True, 5, 5, 5),
            ("flag", "old", None, True, 3, 4, 5),
            ("flag", "new", None, False, 5, 5, 5),
            ("gone", "old", None, True, 3, 4, 5),
            ("back", "old", None, True, 1, 2, 5),
            ("back", "new", None, True, 5, 5, 5),
        ],
    )


def test_detects_all_history_violation_types(spark):
    intervals = [
        ("a", 1, 5),
        ("b", 2, 3),
        ("c", 5, 6),
        ("c", 7, 7),
        ("d", 8, 8),
        ("e", 10, 11),
        ("f", 12, 11),
    ]
    history = make_df(
        spark,
        INTERVAL_SCHEMA,
        [("x", None, tier, None, start, end) for tier, start, end in intervals],
    )
    assert collect_sorted_rows(
        find_history_violations(history, TIER_HISTORY_SPEC).select("first", "defect")
    ) == [
        (2, "overlap"),
        (5, "overlap"),
        (7, "unmerged"),
        (10, "gap"),
        (12, "inverted"),
    ]


def test_builds_user_and_host_date_lists(spark, warehouse):
    large_user_id = Decimal(18 * 10**18)
    devices = make_df(
        spark, raw.DEVICES.schema, [(1, "Lynx"), (1, "Lynx"), (2, "Moth"), (3, None)]
    )
    event_rows = [
        (large_user_id, 1, "h1", "2023-01-01 08:00:00"),
        (large_user_id, 1, "h1", "2023-01-01 23:59:59"),
        (large_user_id, 2, "h2", "2023-01-02 12:00:00"),
        (Decimal(7), 3, None, "2023-01-02 10:00:00"),
        (Decimal(7), 9, "h1", "2023-01-02 11:00:00"),
        (large_user_id, 1, "h1", "2023-01-03 00:00:00"),
        (None, 1, "h2", "2023-01-03 09:00:00"),
    ]
    events = make_df(spark, raw.WEB_EVENTS.schema, event_rows)

    def make_snapshots(key, *day_lists):
        days = range(5 - len(day_lists), 5)
        return [
            (*key, [date(2023, 1, n) for n in active_days], date(2023, 1, day))
            for day, active_days in zip(days, day_lists)
        ]

    assert_rows_equal(
        user_devices_loader(warehouse, devices).snapshots(events),
        make_snapshots((str(large_user_id), "Lynx"), [1], [1], [3, 1], [3, 1])
        + make_snapshots((str(large_user_id), "Moth"), [2], [2], [2]),
    )
    assert_rows_equal(
        hosts_loader(warehouse).snapshots(events),
        make_snapshots(["h1"], [1], [2, 1], [3, 2, 1], [3, 2, 1])
        + make_snapshots(["h2"], [2], [3, 2], [3, 2]),
    )


def test_assigns_all_five_lifecycle_states(spark):
    records = [
        ("p1", 2000),
        ("p1", 2001),
        ("p1", 2001),
        ("p1", 2004),
        ("p2", 2003),
        (None, 2001),
    ]
    assert_rows_equal(
        build_player_states(make_df(spark, raw.PLAYER_SEASONS.schema, records)),
        [
            ("p1", 2000, 2000, "New", 2000),
            ("p1", 2000, 2001, "Continued Playing", 2001),
            ("p1", 2000, 2001, "Retired", 2002),
            ("p1", 2000, 2001, "Stayed Retired", 2003),
            ("p1", 2000, 2004, "Returned from Retirement", 2004),
            ("p1", 2000, 2004, "Retired", 2005),
            ("p2", 2003, 2003, "New", 2003),
            ("p2", 2003, 2003, "Retired", 2004),
            ("p2", 2003, 2003, "Stayed Retired", 2005),
        ],
    )


def test_duplicate_rows_count_towards_points_but_not_wins(spark):
    games = make_df(spark, raw.GAMES.schema, [(1, 2020, 10, 1), (2, 2021, 10, 0)])
    box_score_rows = [
        (1, 10, "X", 100, "A", 20),
        (1, 10, "X", 100, "A", 20),
        (1, 10, "X", 101, "B", None),
        (1, 20, "Y", 200, "C", 15),
        (2, 10, "X", 100, "A", 10),
        (2, 20, "Y", 200, "C", 30),
        (3, 20, "Y", 200, "C", 7),
    ]
    rollup = summary.build_points_wins_summary(
        make_df(spark, raw.GAME_DETAILS.schema, box_score_rows), games
    )

    def collect_leaderboard(level, *columns, top=None):
        return collect_rows(
            leaderboard(
                rollup,
                level,
                summary.POINTS_COLUMN,
                [*columns, summary.POINTS_COLUMN, summary.WINS_COLUMN],
                top,
            )
        )

    assert collect_leaderboard("team", "team_city", "season") == [
        ("Y", "(Overall)", 52, 1),
        ("X", "(Overall)", 50, 1),
    ]
    assert collect_leaderboard("player_pts_by_team", "player_name", top=2) == [
        ("C", 52, 1),
        ("A", 50, 1),
    ]
    assert collect_leaderboard("player_pts_by_season", "player_name", "season") == [
        ("A", "2020", 40, 1),
        ("C", "2021", 30, 1),
        ("C", "2020", 15, 0),
        ("A", "2021", 10, 0),
        ("C", "(Overall)", 7, 0),
        ("B", "2020", 0, 1),
    ]


@pytest.mark.parametrize(
    ("job", "rank"),
    [
        (summary.leaderboard_team_wins, lambda row: -row[1]),
        (summary.leaderboard_player_team, lambda row: -row[1]),
        (summary.leaderboard_player_season, lambda row: -row[1]),
        (actors_scd_increment, lambda row: (row[4], row[0])),
    ],
)
def test_job_results_are_sorted(spark, odd_dir, job, rank):
    rows = collect_rows(job(spark, odd_dir))
    assert len(set(map(rank, rows))) > 2
    assert rows == sorted(rows, key=rank)


def test_unordered_deduplication_does_not_mix_values_across_rows(spark):
    rows = [(None, "a", None), (None, None, "b"), (1, "c", "d")]
    deduplicated_rows = collect_sorted_rows(
        deduplicate(make_df(spark, "key int, x string, y string", rows), ["key"])
    )
    assert deduplicated_rows in ([rows[0], rows[2]], [rows[1], rows[2]])
