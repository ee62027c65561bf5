"""Tests for cross-entropy difference scoring against brute-force leave-one-out n-gram models."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import target_likeness
from tallyhouse.llm.lm_scoring import cross_entropy_difference
from tallyhouse.llm.sources import LABELS
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import make_df, settings


def brute_force_losses(rows, order, prior):
    """Return per-token target and background losses for each ``(doc_id, text, in_target, in_background)`` row."""
    tokens_by_doc = {
        doc_id: re.findall(rb"[a-z0-9\x80-\xff]+|\S", text.encode().lower())
        for doc_id, text, _, _ in rows
    }
    training_ids = [[row[0] for row in rows if row[column]] for column in (2, 3)]
    vocabulary = {
        word
        for word, count in Counter(
            word for doc_id in training_ids[0] for word in tokens_by_doc[doc_id]
        ).items()
        if count >= 2
    }
    ngrams_by_doc = {}
    for doc_id, tokens in tokens_by_doc.items():
        padded = (
            ["start"] * (order - 1)
            + [word if word in vocabulary else "unknown" for word in tokens]
            + ["end"]
        )
        ngrams_by_doc[doc_id] = [
            tuple(padded[i : i + order]) for i in range(len(tokens) + 1)
        ]
    corpus_sizes = [
        sum(len(ngrams_by_doc[doc_id]) for doc_id in doc_ids)
        for doc_ids in training_ids
    ]

    def compute_losses(doc_id, model_index):
        training_ngrams = [
            ngram
            for other_id in training_ids[model_index]
            if other_id != doc_id
            for ngram in ngrams_by_doc[other_id]
        ]
        suffixes = [
            ngram[start:] for ngram in training_ngrams for start in range(order)
        ]
        counts = Counter(suffixes)
        context_counts = Counter(ngram[:-1] for ngram in suffixes)
        scale = corpus_sizes[0] / corpus_sizes[model_index]
        for ngram in ngrams_by_doc[doc_id]:
            probability = (scale * counts[ngram[-1:]] + 1) / (
                scale * context_counts[()] + len(vocabulary) + 2
            )
            for n in range(2, order + 1):
                probability = (scale * counts[ngram[-n:]] + prior * probability) / (
                    scale * context_counts[ngram[-n:-1]] + prior
                )
            yield -math.log2(probability)

    return {
        doc_id: (list(compute_losses(doc_id, 0)), list(compute_losses(doc_id, 1)))
        for doc_id in tokens_by_doc
    }


# At the highest order, an n-gram does not fit in a single 63-bit integer.
@pytest.mark.parametrize("order", [2, 3, 25])
def test_per_token_scores_match_brute_force(spark, order):
    rng = Random(0)
    texts = [
        generate_text(rng, doc_id % 30, "ab" if doc_id % 3 else "bÉ")
        .title()
        .replace("a ", "a, ")
        for doc_id in range(60)
    ]
    rows = [
        (doc_id, text, doc_id % 3 == 0, doc_id % 7 > 0)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, good boolean, usual boolean", rows
    ).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        scored = cross_entropy_difference(
            docs_df, docs_df.good, docs_df.usual, order=order, prior=3.0, per_token=True
        ).collect()
    expected = brute_force_losses(rows, order, 3.0)
    assert sorted(row.doc_id for row in scored) == list(expected)
    for row in scored:
        target_losses, background_losses = expected[row.doc_id]
        assert row.n_tokens == len(target_losses) and row.target_loss == pytest.approx(
            sum(target_losses) / len(target_losses)
        )
        assert row.token_differences == pytest.approx(
            [a - b for a, b in zip(target_losses, background_losses)]
        )
        assert row.difference == pytest.approx(
            (sum(target_losses) - sum(background_losses)) / len(target_losses)
        )


def test_long_ngrams_differing_only_in_first_word_are_counted_separately(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [
        (doc_id, f"{'ab'[doc_id % 2]} {passage}", doc_id % 3 > 0, True)
        for doc_id in range(9)
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, good boolean, usual boolean", rows
    ).repartition(3)
    scored = cross_entropy_difference(
        docs_df, docs_df.good, order=25, prior=3.0
    ).collect()
    expected = {
        doc_id: sum(target_losses) / len(target_losses)
        for doc_id, (target_losses, _) in brute_force_losses(rows, 25, 3.0).items()
    }
    assert {row.doc_id: row.target_loss for row in scored} == pytest.approx(
        expected, rel=1e-12
    )


def test_vocabulary_includes_all_repeated_words_of_large_target_corpus(spark):
    num_words, doc_length = 1_050_000, 50_000
    target_texts = 2 * [
        " ".join(f"w{i}" for i in range(start, start + doc_length))
        for start in range(0, num_words, doc_length)
    ]
    docs_df = make_corpus_df(
        spark, [(-1, "w7 w8"), (-2, "never seen"), *enumerate(target_texts)]
    )
    scored = {
        row.doc_id: row
        for row in cross_entropy_difference(docs_df, F.col("doc_id") >= 0).collect()
    }
    smoothed_total = len(target_texts) * (doc_length + 1) + num_words + 2
    word_probability = 3 / smoothed_total
    end_probability = (len(target_texts) + 1) / smoothed_total
    probabilities = (
        1000 * word_probability / (len(target_texts) + 1000),
        (2 + 1000 * word_probability) / 1002,
        1000 * end_probability / 1002,
    )
    assert scored[-1].target_loss == pytest.approx(
        -sum(map(math.log2, probabilities)) / 3, rel=1e-12
    )
    assert scored[-1].target_loss < scored[-2].target_loss


def test_handles_texts_without_words(spark):
    scored = cross_entropy_difference(
        make_corpus_df(spark, EDGE_CASE_ROWS[:3]), F.lit(True)
    ).collect()
    assert [(row.n_tokens, row.difference) for row in scored] == [(1, 0)] * 3


def test_handles_edge_case_rows(spark):
    scored = cross_entropy_difference(
        make_corpus_df(spark, EDGE_CASE_ROWS), F.col("doc_id") >= 4
    ).collect()
    by_id = {row.doc_id: row for row in scored}
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        math.isfinite(row.difference) for row in scored
    )
    assert by_id[1][1:] == by_id[2][1:] and (by_id[1].n_tokens, by_id[8].n_tokens) == (
        1,
        120_001,
    )
    assert {
        row.difference
        for row in cross_entropy_difference(
            make_corpus_df(spark, EDGE_CASE_ROWS), F.lit(False)
        ).collect()
    } == {0}
    assert (
        cross_entropy_difference(make_corpus_df(spark, []), F.lit(True)).collect() == []
    )


def test_low_quality_documents_have_higher_cross_entropy_difference(spark, samples):
    source_dir = str(samples / "sf0.01")
    scored = (
        target_likeness(spark, source_dir)
        .join(LABELS.read(spark, source_dir), "doc_id")
        .toPandas()
    )
    low_quality_scores, high_quality_scores = (
        scored.difference[scored.quality == label].to_numpy() for label in (0, 1)
    )
    assert (low_quality_scores[:, None] > high_quality_scores).mean() > 0.8
