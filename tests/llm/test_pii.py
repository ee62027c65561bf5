"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.cli import main
from tallyhouse.llm.__main__ import CORPUS_JOBS
from tallyhouse.llm.jobs import personal_data_report
from tallyhouse.llm.pii import BASE_KINDS, find_pii, detect_pii_spans, redact_pii
from tallyhouse.llm.sources import DOCUMENTS
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_corpus_df
from tests.support import assert_rows_equal, get_physical_plan


def is_card(text):
    digits = re.findall("[0-9]", text)[::-1]
    luhn_sum = sum(
        sum(map(int, str(int(digit) * (1 + position % 2))))
        for position, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(re.findall("[0-9]", text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@.-+ (é🙂10",
    "a@b.c",
    "1.2.3",
    ".255",
    "256",
    "4111111111111111",
    "4111 1111",
    "+49 30",
    "555-0199",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def scan_pii(text):
    return detect_pii_spans(pa.array([text]))[0]


@settings(deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in scan_pii(text) if span.kind in BASE_KINDS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "context, value, kind, mistyped",
    [
        ("", "GB82 WEST 1234 5698 7654 32", "iban", "GB82 WEST 1234 5698 7654 33"),
        ("", "DE89370400440532013000", "iban", "DE98370400440532013000"),
        ("Amex", "3782 822463 10005", "other_card", "3782 822463 10006"),
        ("", "2 55 08 14 168 025 38", "fr_nir", "2 55 08 14 168 025 39"),
        ("", "12345678Z", "es_dni", "12345678A"),
        ("SSN:", "078-05-1120", "us_ssn", "666-05-1120"),
        ("Telefon", "(030) 555-0199", "local_phone", "(030) 55"),
        ("", "2001:db8::8a2e:7334", "ipv6", "2001::db8::7334"),
    ],
)
def test_extended_pii_kinds_are_detected_only_when_valid(
    context, value, kind, mistyped
):
    text = f"🙂 {context} {value} AND more"
    assert [(span.kind, text[span.start : span.end]) for span in scan_pii(text)] == [
        (kind, value)
    ]
    assert scan_pii(text.replace(value, mistyped)) == []


def test_context_words_adjust_score_without_dropping_base_spans():
    distant_context = "card" + " x" * 40
    scores = [
        scan_pii(f"{context} 4111 1111 1111 1111")[0].score
        for context in ("Invoice", "", distant_context, "Kreditkarte")
    ]
    assert scores == [0.35, 0.65, 0.65, 1.0]
    assert scan_pii("078-05-1120") == scan_pii("tracking 12345678Z") == []
    assert [span[:3] for span in scan_pii("card 4111 1111 1111 1111 12 2030")] == [
        ("other_card", 5, 24)
    ]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "+1", "a@", "1 ", "0", "abcd:"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert "email" in [
        span.kind for span in scan_pii(unit * 100_000 + ".1.1.1 and a@example.org")
    ]


def test_detection_and_redaction_handle_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} +12025550199@example.org, 192.0.2.1.")]
    detected_df = find_pii(make_corpus_df(spark, rows)).select("doc_id", "spans.kind")
    assert_rows_equal(
        detected_df,
        [
            (doc_id, ["email", "ip", "phone"] if doc_id == 9 else [])
            for doc_id, _ in rows
        ],
    )
    redacted_df = redact_pii(make_corpus_df(spark, rows)).select("doc_id", "text")
    assert_rows_equal(
        redacted_df, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} [EMAIL], [IP].")]
    )
    assert find_pii(make_corpus_df(spark, [])).collect() == []


def test_job_matches_reference_patterns_in_single_pass(spark, samples):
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
    report_df = personal_data_report(spark, source_dir)
    assert_rows_equal(report_df.drop("scores"), expected)
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count("makeValid") == 1
    )


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "report")
    main(
        [
            "run",
            "personal_data_report",
            "--source-dir",
            sample_dir,
            "--output",
            output_dir,
        ],
        CORPUS_JOBS,
    )
    assert (
        spark.read.parquet(output_dir).count()
        == DOCUMENTS.read(spark, sample_dir).count()
    )
