"""Detect and redact credentials using three baseline regex patterns plus a trained tagger for what they miss."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.secret_examples import generate_examples
from tallyhouse.llm.secret_tagger import SecretTagger
from tallyhouse.llm.spans import (
    SPANS_TYPE,
    Span,
    redact_texts,
    spans_to_arrow,
    filter_uncovered_spans,
)
from tallyhouse.llm.tasks import bounded_sample, make_text_udf, whole_text

# Maps each kind to (pattern, minimum capture group length). The reported span covers the full match.
_BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
BASE_KINDS = tuple(_BASE_PATTERNS)
_BACKGROUND_CHARACTERS = 160


def detect_base_spans(texts: pa.Array) -> list[list[Span]]:
    """For each text, return the leftmost non-overlapping matches of each base pattern that meet its minimum length."""
    spans_by_text = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in _BASE_PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans_by_text[row] += [
                Span(kind, *match.span(), 1.0)
                for match in matches
                if len(match[1]) >= min_length
            ]
    return spans_by_text


def detect_secret_spans(
    texts: pa.Array, paths: pa.Array, tagger: SecretTagger
) -> list[list[Span]]:
    """Return the secret spans for each text, sorted by start offset and then by kind (``BASE_KINDS``, then ``tagged``)."""
    return [
        (
            sorted(
                base_spans + filter_uncovered_spans(tagged_spans, base_spans),
                key=lambda span: span.start,
            )
            if base_spans
            else tagged_spans
        )
        for base_spans, tagged_spans in zip(
            detect_base_spans(texts), tagger.tag(texts, paths.to_pylist())
        )
    ]


def train_secret_tagger(
    docs: DataFrame, text_column: str = "text", max_examples: int = 6000
) -> SecretTagger:
    """Train a tagger on synthetic secrets and hard negatives inserted into text sampled from ``docs``.

    Collects at most ``max_examples`` snippets of up to 160 characters, sampled by hash from any position in
    the texts. Snippets in which a base pattern detects a secret are discarded. Falls back to random words
    if no text is available. To train on your own labelled data, call ``SecretTagger.fit`` instead.
    """
    texts_df = docs.select(whole_text(text_column).alias("text"))
    start = (
        F.pmod(
            F.xxhash64("text"),
            F.greatest(F.length("text") - _BACKGROUND_CHARACTERS, F.lit(1)),
        )
        + 1
    )
    snippets_df = texts_df.select(
        F.substring("text", start.cast("int"), F.lit(_BACKGROUND_CHARACTERS)).alias(
            "text"
        )
    )
    sample = [
        row.text
        for row in bounded_sample(snippets_df, max_examples, "text").collect()
        if row.text
    ]
    background_texts = [
        text
        for text, spans in zip(sample, detect_base_spans(pa.array(sample, pa.string())))
        if not spans
    ]
    return SecretTagger.fit(generate_examples(background_texts, max_examples))


def _input_columns(text_column: str, path_column: str | None) -> tuple[Column, Column]:
    return whole_text(text_column), (
        whole_text(path_column) if path_column else F.lit("")
    )


def find_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    text_column: str = "text",
    spans_column: str = "spans",
    path_column: str | None = None,
) -> DataFrame:
    """Scan each full text and add a column of secret spans with ``kind``, ``start``, ``end`` and ``score``.

    Base pattern matches are always reported, even when they overlap. Tagged spans contained in such a match
    are dropped. If ``path_column`` is given, the tagger uses the file extension as a feature. Does not shuffle.

    Null and empty texts have no spans, and null paths are treated as unknown. Rows are scanned independently,
    including duplicates. An existing ``spans_column`` is overwritten.
    """
    detect_udf = make_text_udf(
        docs.sparkSession,
        lambda *inputs: spans_to_arrow(detect_secret_spans(*inputs, tagger)),
        SPANS_TYPE,
    )
    return docs.withColumn(
        spans_column, detect_udf(*_input_columns(text_column, path_column))
    )


def redact_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    text_column: str = "text",
    path_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each ``find_secrets`` span with ``[SECRET]`` and update ``length_column`` if it exists.

    Rows without secrets, including those with a null text, are unchanged.
    """

    def redact_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        spans_by_text = detect_secret_spans(texts, paths, tagger)
        return redact_texts(
            texts,
            [
                [span._replace(kind="secret") for span in spans]
                for spans in spans_by_text
            ],
        )

    redacted_text = make_text_udf(docs.sparkSession, redact_batch, "string")(
        *_input_columns(text_column, path_column)
    )
    updated_columns = {text_column: F.coalesce(redacted_text, text_column)}
    if length_column in docs.columns:
        updated_columns[length_column] = F.coalesce(
            F.length(redacted_text), length_column
        )
    return docs.withColumns(updated_columns)
