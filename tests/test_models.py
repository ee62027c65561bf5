"""Test ML models for holdout accuracy, absence of data leakage, and valid output on any input."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.films.forecast import actor_rating_forecast
from tallyhouse.plans.league.retirement import player_retirement_model
from tallyhouse.plans.web import behaviour
from tallyhouse.plans.web.behaviour import (
    SEGMENT_CENTROIDS,
    user_activity_segments,
    user_churn_model,
)
from tallyhouse.plans.web.engagement import USER_STATE_LABELS, user_state_forecast
from tallyhouse.plans.web.sql import HITS_CTE, USER_ACTIVITY_FLAGS
from tallyhouse.plans.web.sql import USER_STATES as USER_STATES_SQL
from tests.support import assert_rows_equal, query, collect_sorted_rows, write_sources

CHURN_LABELS = f"""
    WITH {HITS_CTE}
    SELECT user_id, max(day) <= max(last_day) - 7 FROM user_days JOIN calendar ON day = today_date
    GROUP BY user_id HAVING bool_or(last_day - day BETWEEN 7 AND 38)"""
RETIREMENT_LABELS = """
    SELECT player_name, max(season) < max(latest)
    FROM (SELECT *, max(season) OVER () AS latest FROM player_seasons WHERE player_name IS NOT NULL)
    GROUP BY player_name HAVING bool_or(season = latest - 1)"""
RATING_LABELS = """
    SELECT actorid, lag(avg(rating)) OVER (PARTITION BY actorid ORDER BY year) AS previous, avg(rating)
    FROM actor_films WHERE isfinite(rating) AND actorid IS NOT NULL AND year IS NOT NULL
    GROUP BY actorid, year QUALIFY year = 2022 AND previous IS NOT NULL"""


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def mean_squared_error(actual, predicted):
    return ((actual - predicted) ** 2).mean()


@pytest.mark.parametrize(
    ("job", "labels"),
    [
        (user_churn_model, CHURN_LABELS),
        (player_retirement_model, RETIREMENT_LABELS),
        (actor_rating_forecast, RATING_LABELS),
    ],
    ids=["churn", "retirement", "rating"],
)
def test_every_entity_is_labelled_and_scored(spark, source_dir, job, labels):
    result = job(spark, source_dir).toArrow()
    assert_rows_equal(
        result.drop_columns(result.column_names[-1]), query(source_dir, labels)
    )
    assert np.isfinite(result.columns[-1].to_numpy()).all()


@pytest.mark.parametrize(
    ("job", "least_area"), [(user_churn_model, 0.8), (player_retirement_model, 0.65)]
)
def test_classifiers_beat_constant_baseline_on_holdout(spark, samples, job, least_area):
    result = job(spark, str(samples / "sf0.1")).toArrow().to_pandas()
    labels = result.iloc[:, 1]
    scores = result.iloc[:, 2]
    assert scores.between(0, 1).all()
    assert roc_auc(labels, scores) >= least_area
    assert mean_squared_error(labels, scores) < mean_squared_error(
        labels, labels.mean()
    )


def test_churn_model_trains_on_all_prior_weeks(spark, sample_dir, monkeypatch):
    original_train = behaviour.train_churn_model
    example_counts = []
    monkeypatch.setattr(
        behaviour,
        "train_churn_model",
        lambda *args: example_counts.append(args[1].count()) or original_train(*args),
    )
    user_churn_model(spark, sample_dir)
    examples_sql = f"""
        WITH {HITS_CTE}
        SELECT DISTINCT user_id, weeks FROM user_days JOIN calendar ON day = today_date, range(2, 100) AS back(weeks)
        WHERE last_day - day - 7 * weeks BETWEEN 0 AND 31"""
    assert example_counts == [query(sample_dir, examples_sql).num_rows]


def test_rating_forecast_beats_previous_rating_and_constant_baselines(spark, samples):
    result = actor_rating_forecast(spark, str(samples / "sf0.1")).toArrow().to_pandas()
    actual = result.actual_rating
    baseline_errors = mean_squared_error(
        actual, result.previous_rating
    ), mean_squared_error(actual, actual.mean())
    assert mean_squared_error(actual, result.predicted_rating) < min(baseline_errors)


@pytest.mark.parametrize(
    ("job", "table", "other_future"),
    [
        (
            user_churn_model,
            "web_events",
            "if(event_time >= '2023-01-25', 1, user_id) AS user_id",
        ),
        (
            player_retirement_model,
            "player_seasons",
            "if(season = 2022, 'Someone Else', player_name) AS player_name",
        ),
        (
            actor_rating_forecast,
            "actor_films",
            "if(year >= 2022, rating / 2, rating) AS rating",
        ),
    ],
    ids=["churn", "retirement", "rating"],
)
def test_holdout_data_does_not_leak_into_scores(
    spark, sample_dir, tmp_path, job, table, other_future
):
    pq.write_table(
        query(sample_dir, f"SELECT * REPLACE ({other_future}) FROM {table}"),
        tmp_path / f"{table}.parquet",
    )
    original, perturbed = (
        job(spark, input_dir).toArrow() for input_dir in (sample_dir, str(tmp_path))
    )
    assert collect_sorted_rows(original) != collect_sorted_rows(perturbed)
    key_and_score = [0, original.num_columns - 1]
    assert_rows_equal(perturbed.select(key_and_score), original.select(key_and_score))


def spread(features, cluster_ids):
    """Return each row's squared distance to its cluster centroid."""
    distances = np.zeros(len(features))
    for cluster_id in set(cluster_ids):
        mask = cluster_ids == cluster_id
        distances[mask] = ((features[mask] - features[mask].mean(axis=0)) ** 2).sum(
            axis=1
        )
    return distances


def get_segments_and_baseline(segments_df):
    users = segments_df.toArrow().to_pandas()
    bits = np.array(
        [list(pattern) for pattern in users.activity_bits], dtype=int
    ).reshape(-1, 32)
    return users, bits, spread(bits, np.digitize(bits.sum(axis=1), [2, 4, 8, 16])).sum()


def test_segments_are_consistent_with_stored_centroids(spark, source_dir, warehouse):
    result = user_activity_segments(spark, source_dir, warehouse.path)
    active_users_sql = f"SELECT user_id, activity_bits FROM ({USER_ACTIVITY_FLAGS}) WHERE active_days > 0"
    assert_rows_equal(
        result.select("user_id", "activity_bits"), query(source_dir, active_users_sql)
    )

    users, bits, baseline_sse = get_segments_and_baseline(result)
    assert users.distance.to_numpy() == pytest.approx(
        spread(bits, users.segment.to_numpy())
    )
    assert (users.distance >= 0).all() and users.distance.sum() <= baseline_sse + 1e-9
    assert (users.groupby("activity_bits").segment.nunique() == 1).all()
    centroids = dict(collect_sorted_rows(warehouse.table(SEGMENT_CENTROIDS).read()))
    assert centroids.keys() == set(users.segment) <= set(range(5))
    for segment, centroid in centroids.items():
        assert centroid == pytest.approx(bits[users.segment == segment].mean(axis=0))


def test_segments_have_lower_sse_than_active_day_buckets(spark, samples):
    users, _, baseline_sse = get_segments_and_baseline(
        user_activity_segments(spark, str(samples / "sf0.01"))
    )
    assert users.distance.sum() <= 0.95 * baseline_sse


def test_equally_active_users_are_segmented_by_activity_pattern(spark, tmp_path):
    events = [
        {"user_id": Decimal(user), "event_time": f"2023-01-0{user % 5 + 1} 12:00:00"}
        for user in range(20)
    ]
    result = user_activity_segments(spark, write_sources(tmp_path, web_events=events))
    assert_rows_equal(
        result.groupBy("segment", "distance").count(),
        [(segment, 0.0, 4) for segment in range(5)],
    )


def test_state_forecast(spark, source_dir):
    transitions_sql = f"SELECT state, lead(state) OVER (PARTITION BY user_id ORDER BY today_date) FROM ({USER_STATES_SQL})"
    transition_counts = Counter(collect_sorted_rows(query(source_dir, transitions_sql)))

    def transition_prob(origin, target):
        total_outgoing = sum(
            transition_counts[origin, state] for state in USER_STATE_LABELS
        )
        return (
            transition_counts[origin, target] / total_outgoing
            if total_outgoing
            else float(origin == target)
        )

    user_counts, expected = {
        state: float(transition_counts[state, None]) for state in USER_STATE_LABELS
    }, []
    for day in range(31):
        expected += [(day, state, count) for state, count in user_counts.items()]
        user_counts = {
            state: sum(
                count * transition_prob(origin, state)
                for origin, count in user_counts.items()
            )
            for state in USER_STATE_LABELS
        }
    assert_rows_equal(user_state_forecast(spark, source_dir), expected)
