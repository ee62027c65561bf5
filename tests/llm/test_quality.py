"""Tests for the quality classifier's feature counts, solver and held-out accuracy."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import quality
from tallyhouse.llm.jobs import document_quality
from tallyhouse.llm.sources import LABELS
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import make_df, get_physical_plan


def make_labelled_texts(count):
    rng = Random(0)
    texts = [generate_text(rng, 40) for _ in range(count)]
    return [
        (100 + i, text if i % 2 else text.upper().replace(" ", "!! "), i % 2)
        for i, text in enumerate(texts)
    ]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def test_log_count_ratios_aggregate_across_partitions(spark):
    rows = make_labelled_texts(30)
    counts = np.ones((2, quality.NUM_FEATURES))
    for _, text, label in rows:
        counts[label, quality.extract_binary_features(pa.array([text]))[1]] += 1
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    examples_df = make_df(spark, "id bigint, text string, label int", rows).repartition(
        3
    )
    np.testing.assert_allclose(
        quality.log_count_ratios(examples_df),
        np.log(frequencies[1] / frequencies[0]),
        atol=1e-6,
    )


def test_coordinate_descent_matches_projected_gradient_optimum():
    rng = np.random.default_rng(1)
    ratios = rng.normal(size=12)
    labels = rng.integers(2, size=60)
    examples = [
        rng.choice(12, size, replace=False) for size in rng.integers(0, 7, size=60)
    ]
    signed_features = np.zeros((60, 13))
    for row, features, label in zip(signed_features, examples, labels):
        row[features], row[12] = (
            ratios[features] / (np.linalg.norm(ratios[features]) or 1),
            1,
        )
        row *= 2 * label - 1
    multipliers = np.zeros(60)
    for _ in range(20_000):
        multipliers = np.clip(
            multipliers
            + 0.01 * (1 - signed_features @ (signed_features.T @ multipliers)),
            0,
            0.5,
        )

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.5 * np.maximum(0, 1 - signed_features @ weights).sum()
        )

    fitted_weights = np.append(
        *quality.dual_coordinate_descent(examples, labels.tolist(), ratios, cost=0.5)
    )
    assert objective(fitted_weights) == pytest.approx(
        objective(signed_features.T @ multipliers), rel=2e-3
    )


def test_classifies_held_out_documents_accurately(spark, samples):
    source_dir = str(samples / "sf0.01")
    scored = (
        document_quality(spark, source_dir)
        .join(LABELS.read(spark, source_dir), "doc_id", "left")
        .toPandas()
    )
    held_out = scored[scored.held_out & scored.quality.notna()]
    assert scored.doc_id.is_unique and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.5)).all()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_handles_edge_case_rows_and_labels_with_small_sample(spark):
    rows = make_labelled_texts(60)
    docs_df = make_corpus_df(spark, EDGE_CASE_ROWS + [row[:2] for row in rows])
    edge_case_labels = [
        (1, 0),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (7, None),
        (8, 3),
        (None, 1),
        (999, 0),
    ]
    labels_df = make_labels_df(
        spark, edge_case_labels + [row[::2] for row in rows[:40]]
    )
    result_df = quality.score_quality(
        docs_df, quality.fit_quality_model(docs_df, labels_df, max_examples=20)
    )
    scored = result_df.select("doc_id", "score", "predicted").collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(EDGE_CASE_ROWS) + 60 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert by_id[1].score == by_id[2].score
    assert all(by_id[doc_id].predicted == label for doc_id, _, label in rows)


def test_model_without_labels_keeps_all_rows_and_scores_without_shuffle(spark):
    docs_df = make_df(spark, "doc_id bigint, text string", EDGE_CASE_ROWS)
    model = quality.fit_quality_model(docs_df, make_labels_df(spark, []))
    assert quality.filter_by_quality(docs_df, model).count() == len(EDGE_CASE_ROWS)
    assert quality.score_quality(make_corpus_df(spark, []), model).isEmpty()
    assert "Exchange" not in get_physical_plan(quality.score_quality(docs_df, model))
