"""Test graph and rating jobs against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ratings
from tallyhouse.operators.graph import components
from tallyhouse.operators.graph.neighbours import build_neighbourhoods
from tallyhouse.operators.graph.pagerank import pagerank
from tallyhouse.operators.ratings import ConvergenceError, colley_ratings
from tallyhouse.plans.films.costars import costar_distance, costar_influence
from tallyhouse.plans.league.teams import team_strength_ratings
from tallyhouse.plans.web.identity import user_identity_clusters
from tests.support import (
    assert_rows_equal,
    make_df,
    query,
    collect_sorted_rows,
    write_sources,
)

MEMBERSHIP_SCHEMA = "node bigint, group bigint"


def build_adjacency(memberships):
    members = defaultdict(set)
    for node, group in memberships:
        if node is not None and group is not None:
            members[group].add(node)
    neighbours = {node: set() for node, _ in memberships if node is not None}
    for group in members.values():
        for node in group:
            neighbours[node] |= group - {node}
    return neighbours


def compute_distances(source, neighbours):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def brute_force_pagerank(neighbours, iterations):
    num_nodes = len(neighbours)
    scores = {node: 1 / num_nodes for node in neighbours}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not neighbours[node]
        )
        scores = {
            node: 0.15 / num_nodes
            + 0.85
            * (
                sum(scores[src] / len(neighbours[src]) for src in adjacent)
                + dangling_mass / num_nodes
            )
            for node, adjacent in neighbours.items()
        }
    return [(node, len(neighbours[node]), score) for node, score in scores.items()]


def brute_force_colley(matches):
    rows = []
    for season in {season for season, _, _ in matches}:
        season_matches = [
            (winner, loser)
            for match_season, winner, loser in matches
            if match_season == season
        ]
        teams = sorted({team for match in season_matches for team in match})
        wins, losses = (Counter(side) for side in zip(*season_matches))
        colley_matrix = np.diag([2.0 + wins[team] + losses[team] for team in teams])
        for winner, loser in season_matches:
            colley_matrix[teams.index(winner), teams.index(loser)] -= 1
            colley_matrix[teams.index(loser), teams.index(winner)] -= 1
        ratings = np.linalg.solve(
            colley_matrix, [1 + (wins[team] - losses[team]) / 2 for team in teams]
        )
        rows += [
            (season, team, wins[team], losses[team], rating)
            for team, rating in zip(teams, ratings)
        ]
    return rows


def test_costar_influence(spark, source_dir):
    neighbours = build_adjacency(
        collect_sorted_rows(
            query(source_dir, "SELECT actorid, filmid FROM actor_films")
        )
    )
    assert_rows_equal(
        costar_influence(spark, source_dir), brute_force_pagerank(neighbours, 20)
    )


@pytest.mark.parametrize("max_listed_group", [1, 5])
def test_overlapping_large_groups_count_each_neighbour_once(spark, max_listed_group):
    rng = random.Random(1)
    memberships = [
        (rng.randrange(40), int(rng.expovariate(0.15))) for _ in range(120)
    ] + [(99, None), (None, 1)]
    graph = build_neighbourhoods(
        make_df(spark, MEMBERSHIP_SCHEMA, memberships), max_listed_group
    )
    assert_rows_equal(
        pagerank(graph, iterations=3),
        brute_force_pagerank(build_adjacency(memberships), 3),
    )


def count_adjacency_entries(graph):
    return sum(hop.agg(F.sum(F.size("others"))).first()[0] for hop in graph.hops)


def test_overlapping_groups_above_size_threshold_do_not_inflate_adjacency(spark):
    rng = random.Random(3)
    casts_df = make_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [(node, cast) for cast in range(8) for node in rng.sample(range(700), 257)],
    )
    small_group_graph, large_group_graph = (
        build_neighbourhoods(casts_df, threshold) for threshold in (257, 256)
    )
    assert count_adjacency_entries(large_group_graph) <= count_adjacency_entries(
        small_group_graph
    )
    assert {tuple(hop.dtypes) for hop in large_group_graph.hops} == {
        tuple(small_group_graph.hops[0].dtypes)
    }


def test_large_group_is_not_expanded_into_pairwise_edges(spark):
    graph = build_neighbourhoods(
        spark.range(50_000).select(F.col("id").alias("node"), F.lit(0).alias("group"))
    )
    assert count_adjacency_entries(graph) == 5 * 50_000 + 1
    sums_df = graph.gather(graph.nodes.select("id", F.lit(1.0).alias("value")))
    assert collect_sorted_rows(sums_df.drop("id").distinct()) == [(49_999.0, 49_999)]


def test_hub_adjacency_list_is_split_across_rows(spark):
    star_df = spark.range(1, 20_001).select(
        F.explode(F.array("id", F.lit(0))).alias("node"), F.col("id").alias("group")
    )
    [adjacency_df] = build_neighbourhoods(star_df).hops
    max_list_size, total_entries = adjacency_df.agg(
        F.max(F.size("others")), F.sum(F.size("others"))
    ).first()
    assert max_list_size <= 4096
    assert total_entries == 40_000


def test_costar_distance(spark, source_dir):
    credits = collect_sorted_rows(
        query(source_dir, "SELECT DISTINCT actorid, filmid FROM actor_films")
    )
    neighbours = build_adjacency(credits)
    film_counts = Counter(actor for actor, film in credits if film is not None)
    source = min(
        neighbours, key=lambda actor: (-film_counts[actor], actor), default=None
    )
    distances = compute_distances(source, neighbours) if neighbours else {}
    assert_rows_equal(
        costar_distance(spark, source_dir),
        [(actor, source, distances.get(actor)) for actor in neighbours],
    )


def test_distance_has_no_upper_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.graph.distances._WORTH_DROPPING", 3)
    chain = [
        {"actorid": f"a{edge + offset:02d}", "filmid": f"f{edge}"}
        for edge in range(24)
        for offset in (0, 1)
    ]
    result = costar_distance(spark, write_sources(tmp_path, actor_films=chain))
    assert_rows_equal(result, [(f"a{i:02d}", "a01", abs(i - 1)) for i in range(25)])


def test_user_identity_clusters(spark, source_dir):
    neighbours = build_adjacency(
        collect_sorted_rows(
            query(source_dir, "SELECT DISTINCT user_id, device_id FROM web_events")
        )
    )
    clusters = {user: compute_distances(user, neighbours) for user in neighbours}
    expected = [
        (str(user), str(min(cluster)), len(cluster))
        for user, cluster in clusters.items()
    ]
    assert_rows_equal(user_identity_clusters(spark, source_dir), expected)


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    original_stage, staged_dfs = components.stage, []
    monkeypatch.setattr(
        components, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    chain_df = make_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [(edge + offset, edge) for edge in range(2000) for offset in (0, 1)],
    )
    assert collect_sorted_rows(
        components.connected_components(chain_df).groupBy("component", "size").count()
    ) == [(0, 2001, 2001)]
    assert len(staged_dfs) < 20


def test_team_strength_ratings(spark, source_dir):
    games = query(source_dir, "SELECT DISTINCT * EXCLUDE (game_date) FROM games")
    matches = [
        (season, home, visitor) if home_won else (season, visitor, home)
        for game, season, home, home_won, visitor in collect_sorted_rows(games)
        if None not in (game, season, home, visitor)
        and home != visitor
        and home_won in (0, 1)
    ]
    assert_rows_equal(
        team_strength_ratings(spark, source_dir), brute_force_colley(matches)
    )


def test_ratings_match_dense_solver_or_raise_convergence_error(spark, monkeypatch):
    rng = random.Random(2)
    matches = [(2000, *rng.sample(range(6), 2)) for _ in range(40)] + [
        (2001, 1, 2),
        (2001, 2, 1),
        (2002, 1, 2),
    ]
    matches_df = make_df(spark, "season int, winner bigint, loser bigint", matches)
    assert_rows_equal(colley_ratings(matches_df, "season"), brute_force_colley(matches))

    # Stub the matrix-vector product with NaN so that the residual never decreases.
    monkeypatch.setattr(
        ratings,
        "_with_pull",
        lambda teams_df, *_: teams_df.withColumn("pull", F.lit(float("nan"))),
    )
    monkeypatch.setattr(ratings, "_PATIENCE", 2)
    with pytest.raises(ConvergenceError):
        colley_ratings(matches_df, "season")
