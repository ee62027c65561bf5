"""Tests comparing approximate aggregations with exact results."""

from itertools import combinations

from pyspark.sql import functions as F

from tallyhouse.operators.sketches import find_heavy_hitters, estimate_top_group_overlap
from tallyhouse.plans.audits import approx_source_profile
from tallyhouse.plans.web.estimates import approx_active_users, approx_host_overlap
from tallyhouse.plans.web.sql import EXACT_BROWSER_ACTIVE_USERS
from tallyhouse.sources.raw import SOURCES
from tests.support import make_df, query, collect_sorted_rows


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def test_active_users_per_browser(spark, source_dir):
    approx_rows = collect_sorted_rows(approx_active_users(spark, source_dir))
    exact_rows = collect_sorted_rows(query(source_dir, EXACT_BROWSER_ACTIVE_USERS))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert all(
            is_close(a, b) and (b or not a)
            for a, b in zip(approx_row[2:], exact_row[2:])
        ), (approx_row, exact_row)


def test_host_overlap(spark, source_dir):
    top_hosts_sql = """
        SELECT host, list(DISTINCT user_id) FROM web_events WHERE host IS NOT NULL AND user_id IS NOT NULL
        GROUP BY host ORDER BY count(*) DESC, host LIMIT 20"""
    users_by_host = {
        host: set(ids)
        for host, ids in collect_sorted_rows(query(source_dir, top_hosts_sql))
    }
    overlaps = collect_sorted_rows(approx_host_overlap(spark, source_dir))
    assert [row[:2] for row in overlaps] == list(combinations(users_by_host, 2))
    for a, b, approx_union, approx_intersection in overlaps:
        exact_union = len(users_by_host[a] | users_by_host[b])
        assert is_close(approx_union, exact_union) and is_close(
            approx_intersection, len(users_by_host[a] & users_by_host[b]), exact_union
        )


def test_overlap_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    groups = F.explode(
        F.array((F.col("id") / 150_000).cast("int"), F.when(F.col("id") < 50_000, 1))
    )
    df = spark.range(300_000).select("id", groups.alias("group"))
    [(_, _, approx_union, approx_intersection)] = collect_sorted_rows(
        estimate_top_group_overlap(df, "group", "id", top=2)
    )
    assert is_close(approx_union, 300_000) and is_close(
        approx_intersection, 50_000, 300_000
    )


def test_heavy_hitter_threshold_is_inclusive(spark):
    df = make_df(
        spark, "v int", [(value,) for value in [-1] * 7 + [-2] * 6 + list(range(687))]
    )
    assert collect_sorted_rows(find_heavy_hitters(df, ["v"], 0.01)) == [("v", "-1", 7)]


def test_source_profile(spark, source_dir):
    profiles = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_source_profile(spark, source_dir))
    }
    for source in SOURCES:
        table = query(source_dir, f"FROM {source.name}")
        for column in set(table.column_names) - {"seasons"}:
            row_count, null_count, distinct_count = profiles.pop((source.name, column))
            assert (row_count, null_count) == (table.num_rows, table[column].null_count)
            assert is_close(distinct_count, len(table[column].drop_null().unique()))
    assert not profiles
