"""Test the physical plan properties that jobs rely on to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.datelists import collect_datelists, extend_datelists
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.films import sql as films_sql
from tallyhouse.plans.films.actors import (
    ACTORS,
    repair_actors,
    seed_actors,
    build_tiled_actor_snapshots,
)
from tallyhouse.plans.films.history import (
    ACTORS_HISTORY,
    build_actor_history,
    actors_scd_increment,
    credits_point_in_time,
)
from tallyhouse.plans.league import sql as league_sql
from tallyhouse.plans.league.box_scores import (
    BOX_SCORES,
    game_details_dedup,
    upsert_box_scores,
)
from tallyhouse.plans.league.player_states import (
    PLAYER_STATES,
    build_tiled_player_states,
)
from tallyhouse.plans.league.records import (
    player_scoring_streaks,
    player_team_stints,
    season_top_scorers,
)
from tallyhouse.plans.league.teams import team_best_stretch
from tallyhouse.plans.web.events import events_within, web_events_ingest
from tallyhouse.plans.web.hosts import HOSTS, host_activity, hosts_loader
from tallyhouse.plans.web.user_devices import (
    USER_BROWSER_DATELIST_SPEC,
    build_browser_activity,
    user_activity_matrix,
    user_devices_datelist_int,
    user_devices_loader,
)
from tallyhouse.sources.raw import ACTOR_FILMS, DEVICES, PLAYER_SEASONS, WEB_EVENTS
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    query,
    recording_writes,
    settings,
    collect_shuffle_stats,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so that queries are planned as they would be for large tables."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


def get_shuffle_keys(df):
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in exchanges]


def get_final_plan(df):
    """Execute the query and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("\n+- == Initial Plan ==")[0]


def test_backfills_do_not_shuffle_exploded_rows(spark, sample_dir, warehouse):
    credits_df, seasons_df, events_df = (
        source.read(spark, sample_dir)
        for source in (ACTOR_FILMS, PLAYER_SEASONS, WEB_EVENTS)
    )
    assert get_shuffle_keys(
        ACTORS_HISTORY.enforce(build_actor_history(credits_df))
    ) == ["actorid", "actorid, year"]
    for spec, df, expected_shuffle_keys in [
        (ACTORS, build_tiled_actor_snapshots(credits_df), ["actorid, year"]),
        (
            PLAYER_STATES,
            build_tiled_player_states(seasons_df),
            ["player_name", "player_name, season"],
        ),
        (HOSTS, hosts_loader(warehouse).tiled_snapshots(events_df), []),
    ]:
        validated_df = spec.enforce(df)
        last_stage, earlier_stages = get_physical_plan(validated_df).split(
            "Exchange ", 1
        )
        assert re.search(rf"Generate explode.*\[{spec.period}#\d+\]", last_stage)
        assert earlier_stages.startswith("shufflepartitionidpassthrough")
        assert get_shuffle_keys(validated_df) == expected_shuffle_keys


def test_cumulative_arrays_are_not_shuffled(spark, sample_dir):
    last_stage, earlier_stages = get_physical_plan(
        build_tiled_actor_snapshots(ACTOR_FILMS.read(spark, sample_dir))
    ).split("Exchange ", 1)
    assert "flatten(" in last_stage and not re.search(
        r"flatten\(|Window", earlier_stages
    )


def test_seed_shuffles_credits_once_and_preaggregates_hot_keys(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.tiles._MIN_HEAVY_ROWS", 50)
    monkeypatch.setattr("tallyhouse.operators.tiles._MAX_SHARE_ROWS", 100)
    actors = [*map(str, range(50)), *["busy"] * 100, None]
    rows = [
        {"actorid": actor, "year": year} for actor in actors for year in (2000, 2001)
    ]
    with recording_writes() as written_dfs:
        seed_actors(
            warehouse, make_df(spark, ACTOR_FILMS.schema, rows).coalesce(2), 2001
        )
    *hot_key_row_counts, regular_row_count = sorted(
        num_rows for _, num_rows in collect_shuffle_stats(*written_dfs)
    )
    assert regular_row_count == 100 and max(hot_key_row_counts) <= 4
    assert get_final_plan(*written_dfs).count("Exchange ") == 3
    assert len(warehouse.table(ACTORS).read().inputFiles()) == 3


@pytest.mark.parametrize("heavy_rows", [5, 10**9])
def test_seed_result_is_independent_of_hot_key_threshold(
    spark, source_dir, warehouse, monkeypatch, heavy_rows
):
    monkeypatch.setattr("tallyhouse.operators.tiles._MIN_HEAVY_ROWS", heavy_rows)
    monkeypatch.setattr("tallyhouse.operators.tiles._MAX_SHARE_ROWS", 100)
    seed_actors(warehouse, ACTOR_FILMS.read(spark, source_dir), 2022)
    assert_rows_equal(
        warehouse.table(ACTORS).read(), query(source_dir, films_sql.ACTORS_YEARLY_LOAD)
    )


@pytest.mark.parametrize(
    ("busy_year", "other_year", "expected"),
    [(2000, 2001, ("busy", 9)), (2001, 2000, ("a", 1))],
)
def test_seed_handles_only_hot_keys_or_no_hot_keys(
    spark, warehouse, monkeypatch, busy_year, other_year, expected
):
    monkeypatch.setattr("tallyhouse.operators.tiles._MIN_HEAVY_ROWS", 5)
    monkeypatch.setattr("tallyhouse.operators.tiles._MAX_SHARE_ROWS", 3)
    rows = [{"actorid": "busy", "year": busy_year}] * 9 + [
        {"actorid": "a", "year": other_year}
    ]
    seed_actors(
        warehouse, make_df(spark, ACTOR_FILMS.schema, rows).localCheckpoint(), 2000
    )
    assert_rows_equal(
        warehouse.table(ACTORS).read().select("actorid", F.size("films")), [expected]
    )


def test_yearly_scd_merge_shuffles_only_by_actor(spark, odd_dir):
    with recording_writes() as written_dfs:
        history_df = actors_scd_increment(spark, odd_dir)
    assert get_shuffle_keys(written_dfs[-1]) == ["actorid"] * 3
    assert_rows_equal(history_df, query(odd_dir, films_sql.ACTORS_SCD_INCREMENT))


def test_user_activity_is_partially_aggregated_before_shuffle(spark, sample_dir):
    activity_df = build_browser_activity(
        WEB_EVENTS.read(spark, sample_dir), DEVICES.read(spark, sample_dir)
    )
    datelists_df = collect_datelists(activity_df, USER_BROWSER_DATELIST_SPEC)
    for result in (
        datelists_df,
        extend_datelists(
            datelists_df.limit(0), activity_df, USER_BROWSER_DATELIST_SPEC
        ),
    ):
        assert re.search(
            r"hashpartitioning\(user_id#\d+, browser_type.*\n.*partial_collect_set",
            get_physical_plan(result),
        )


def test_actor_history_prunes_film_columns_and_avoids_collect_list(spark, sample_dir):
    plan = get_physical_plan(build_actor_history(ACTOR_FILMS.read(spark, sample_dir)))
    assert (
        "ReadSchema: struct<actorid:string,actor:string,year:int,rating:float>" in plan
    )
    assert "collect_list" not in plan


def test_daily_load_pushes_down_date_filter(spark, sample_dir):
    day = date(2023, 1, 10)
    plan = get_physical_plan(
        host_activity(events_within(WEB_EVENTS.read(spark, sample_dir), day, day))
    )
    assert (
        "GreaterThanOrEqual(event_time,2023-01-10), LessThan(event_time,2023-01-11)"
        in plan
    )
    assert "ReadSchema: struct<host:string,event_time:string>" in plan


def test_daily_load_from_ingested_hits_prunes_partitions(spark, odd_dir):
    day = date(2023, 1, 10)
    plan = get_physical_plan(
        host_activity(events_within(web_events_ingest(spark, odd_dir), day, day))
    )
    assert re.search(r"PartitionFilters: [^]]* >= 2023-01-10[^]]* < 2023-01-11", plan)


def test_bitmask_job_reads_one_partition_without_shuffle(spark, sample_dir):
    bitmasks_df = user_devices_datelist_int(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(bitmasks_df)
    assert all("today_date=2023-01-10" in file for file in bitmasks_df.inputFiles())


@pytest.mark.parametrize("job", [game_details_dedup, season_top_scorers])
def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job", [user_activity_matrix, credits_point_in_time, team_best_stretch]
)
def test_calendar_range_and_window_jobs_avoid_cross_joins_and_python_udfs(
    spark, sample_dir, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (player_team_stints, "game_details", league_sql.PLAYER_TEAM_STINTS),
        (player_scoring_streaks, "game_details", league_sql.PLAYER_SCORING_STREAKS),
        (team_best_stretch, "games", league_sql.TEAM_BEST_STRETCH),
    ],
    ids=["stints", "streaks", "stretch"],
)
def test_long_sequences_split_by_day_scan_source_once_after_skew_detection(
    spark, odd_dir, monkeypatch, job, table, sql
):
    monkeypatch.setattr("tallyhouse.operators.sequences._LONG_SEQUENCE_ROWS", 20)
    result = job(spark, odd_dir)
    assert get_final_plan(result).count(f"/{table}.parquet") == 1
    assert_rows_equal(result, query(odd_dir, sql))


def test_backfill_partitions_are_balanced_by_output_rows(
    spark, sample_dir, warehouse, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.tiles._MAX_BUCKET_ENTITIES", 5)
    loader = user_devices_loader(warehouse, DEVICES.read(spark, sample_dir))
    partition_counts_df = (
        loader.snapshots(WEB_EVENTS.read(spark, sample_dir))
        .groupBy(F.spark_partition_id())
        .count()
    )
    max_partition_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_partition_rows <= 100 < total_rows / 10


def test_merge_pushes_down_key_range_filter(spark, warehouse):
    table = warehouse.table(BOX_SCORES)
    table.upsert(
        make_df(
            spark, BOX_SCORES.schema, [{"game_id": game_id} for game_id in range(9)]
        )
    )
    plan = get_physical_plan(
        table.read_for(make_df(spark, "game_id bigint", [(3,), (5,)]), "game_id")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(game_id,3\),LessThanOrEqual\(game_id,5\)",
        plan,
    )


def test_small_upsert_reads_and_writes_small_fraction_of_large_table(spark, warehouse):
    table = warehouse.table(BOX_SCORES)
    game_ids = range(0, 40 * 65_536, 1024)
    upsert_box_scores(
        warehouse,
        make_df(
            spark, BOX_SCORES.schema, [{"game_id": game_id} for game_id in game_ids]
        ),
    )
    existing_files = set(table.read().inputFiles())
    updates_df = make_df(
        spark,
        BOX_SCORES.schema,
        [{"game_id": game_id, "pts": 1} for game_id in (game_ids[0], game_ids[-1])],
    )
    assert (
        len(table.read_for(updates_df, "game_id").inputFiles())
        == 2
        == len(existing_files) / 20
    )
    upsert_box_scores(warehouse, updates_df)
    new_files = set(table.read().inputFiles()) - existing_files
    assert [spark.read.parquet(file).count() for file in new_files] == [
        1,
        1,
    ] and table.read().count() == len(game_ids)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    facts_df = spark.range(90_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("value")
    )
    lookup_df = (
        spark.range(2000)
        .groupBy((F.col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("label"))
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_conf):
        joined_df = (
            lookup_join(facts_df, lookup_df, ["key"], "left")
            .groupBy("key")
            .agg(F.max("value"), F.max("label"))
        )
        assert "skew=true" in get_final_plan(joined_df)


def test_repair_shuffles_only_actors_with_late_arriving_credits(spark, warehouse):
    cutoff_date = date(2022, 1, 1)
    on_time_df = make_df(
        spark,
        ACTOR_FILMS.schema,
        [{"actorid": str(i), "year": 2000} for i in range(100)],
    )
    late_df = make_df(
        spark,
        ACTOR_FILMS.schema,
        [{"actorid": actor, "year": 2001, "loaded_on": cutoff_date} for actor in "0z"],
    )
    warehouse.table(ACTORS).replace(build_tiled_actor_snapshots(on_time_df))
    with recording_writes() as written_dfs:
        changes_df = repair_actors(warehouse, on_time_df.union(late_df), cutoff_date)
    assert_rows_equal(
        changes_df.select("actorid", F.size("films"), "change"),
        [("0", 2, "update"), ("z", 1, "insert")],
    )
    assert (
        max(num_rows for _, num_rows in collect_shuffle_stats(changes_df, *written_dfs))
        < 10
    )
