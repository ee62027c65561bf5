"""Tests for the CRF against brute-force enumeration and the secret scanner on held-out text. All credentials are synthetic."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.crf import compute_marginals, viterbi
from tallyhouse.llm.jobs import secrets_report
from tallyhouse.llm.secret_examples import Example, generate_examples
from tallyhouse.llm.secret_scan import (
    detect_base_spans,
    find_secrets,
    redact_secrets,
    detect_secret_spans,
    train_secret_tagger,
)
from tallyhouse.llm.secret_tagger import SecretTagger
from tallyhouse.llm.sources import DOCUMENTS
from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.support import assert_rows_equal

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *"=:'\" é🙂\n",
    "token",
    "ApiKey",
    "toKen",
    "PASSWD",
    "AKIA",
    "0123456789",
    "deadbeef",
    "XYZWQRS",
]


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(emissions, transitions, tags):
    """Sum the emission and transition scores of a tag path. ``tags[0]`` is the state before the first token."""
    emission_score = sum(row[tag - 1] for row, tag in zip(emissions, tags[1:]) if tag)
    return emission_score + sum(transitions[tag_pair] for tag_pair in pairwise(tags))


def make_background_texts(seed):
    return [generate_text(Random(seed + i), 24) for i in range(300)]


@pytest.fixture(scope="module")
def tagger():
    return SecretTagger.fit(generate_examples(make_background_texts(0), 6000))


@pytest.mark.parametrize("length", range(8))
def test_viterbi_finds_highest_scoring_path(length):
    for rng in map(np.random.default_rng, range(10)):
        emissions, transitions = 2 * rng.normal(size=(length, 2)), rng.normal(
            size=(3, 3)
        )
        best_path = max(
            product(range(3), repeat=length),
            key=lambda tags: path_score(emissions, transitions, (0, *tags, 0)),
        )
        assert tuple(viterbi(emissions, transitions)) == best_path


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 2))
    transitions = rng.normal(size=(3, 3))
    tag_mass = np.zeros((5, 3))
    transition_mass = np.zeros((3, 3))
    for tags in product(range(3), repeat=5):
        weight = np.exp(path_score(emissions, transitions, (1, *tags)))
        tag_mass[range(5), tags] += weight
        np.add.at(transition_mass, ((1, *tags[:-1]), tags), weight)
    tag_marginals, transition_counts = compute_marginals(
        emissions[:, None], transitions, np.array([1])
    )
    np.testing.assert_allclose(tag_marginals[:, 0], tag_mass / tag_mass[0].sum())
    np.testing.assert_allclose(transition_counts, transition_mass / tag_mass[0].sum())


def test_detects_held_out_secrets_with_exact_offsets(tagger):
    examples = generate_examples(make_background_texts(1000), 1500, seed=1)
    predictions = tagger.tag(
        pa.array([example.text for example in examples]),
        [example.path for example in examples],
    )
    predicted_spans = {
        (row, span.start, span.end)
        for row, spans in enumerate(predictions)
        for span in spans
    }
    expected_spans = {
        (row, *secret)
        for row, example in enumerate(examples)
        for secret in example.secrets
    }
    assert len(predicted_spans & expected_spans) >= 0.95 * max(
        len(predicted_spans), len(expected_spans)
    )


@pytest.mark.parametrize(
    "text",
    [
        "Größe 🙂, then export GH=«ghp_x7Kd92LmQp4Zr8Tn1Vb6Yc3Hs5Wf0JgAe2Uo» and run it.",
        "Send the header Authorization: Bearer «q8Zt3LkP0vX7mB2nR9sW4yD6hJ1cF5gA» with each call.",
        "We connect to postgres://admin:«Zk4mQ9xT2pLw»@db.example.com/shop at night.",
        "The password is required, and the token expires after 3600 seconds.",
        "See getUserAccountSettings in src/main/account_settings.py (x86_64, UTF-8, v2.14).",
    ],
)
def test_tagger_detects_secrets_missed_by_patterns(tagger, text):
    unmarked_text = re.sub("[«»]", "", text)
    (spans,) = detect_secret_spans(pa.array([unmarked_text]), pa.array([""]), tagger)
    assert [unmarked_text[span.start : span.end] for span in spans] == re.findall(
        "«(.*?)»", text
    )
    assert all(span.kind == "tagged" and span.score >= 0.5 for span in spans)


def test_tagger_uses_file_type_as_feature():
    examples = [
        Example("set a1B2c3", [(4, 10)], "prod.env"),
        Example("set a1B2c3", [], "guide.md"),
    ] * 50
    predictions = SecretTagger.fit(examples).tag(
        pa.array(["set x7Y8z9"] * 2), ["a/b.env", "c.md"]
    )
    assert [[span[1:3] for span in spans] for spans in predictions] == [[(4, 10)], []]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    text += "token = " + text
    assert sorted(
        span[:3] for span in detect_base_spans(pa.array([text]))[0]
    ) == sorted(find_reference_spans(text))


def test_detection_and_redaction_handle_edge_case_rows(spark):
    long_text = generate_text(Random(0), 100_000)
    docs_df = make_corpus_df(
        spark, [*EDGE_CASE_ROWS[:-1], (9, f'{long_text} token = "{"9f3a" * 10}" ends')]
    )
    trained_tagger = train_secret_tagger(docs_df)
    detected_df = find_secrets(docs_df, trained_tagger, path_column="key").select(
        "doc_id", "spans.kind"
    )
    assert_rows_equal(
        detected_df,
        [*((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS[:-1]), (9, ["assign", "hex"])],
    )
    redacted_df = redact_secrets(docs_df, trained_tagger).select("doc_id", "text")
    assert_rows_equal(
        redacted_df, [*EDGE_CASE_ROWS[:-1], (9, f'{long_text} [SECRET]" ends')]
    )
    assert (
        find_secrets(
            make_corpus_df(spark, []),
            train_secret_tagger(make_corpus_df(spark, []), max_examples=50),
        ).collect()
        == []
    )


def test_job_reports_base_spans_without_false_positives_in_prose(spark, samples):
    source_dir, expected = str(samples / "sf0.01"), []
    for row in DOCUMENTS.read(spark, source_dir).collect():
        spans = find_reference_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(secrets_report(spark, source_dir).drop("scores"), expected)
