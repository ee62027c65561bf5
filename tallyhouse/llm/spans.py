"""Helpers to serialise, filter, format and redact text spans. Offsets are in code points and end-exclusive."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A detected text span with a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


def spans_to_arrow(spans_by_text: Sequence[Sequence[Span]]) -> pa.Array:
    """Convert per-text span lists to an Arrow array matching ``SPANS_TYPE``."""
    return pa.array(spans_by_text, _ARROW_TYPE)


def filter_uncovered_spans(
    candidates: Iterable[Span], existing_spans: Iterable[Span]
) -> list[Span]:
    """Return the candidates that are not fully contained in any existing span."""
    intervals = sorted((span.start, span.end) for span in existing_spans)
    starts = [start for start, _ in intervals]
    running_max_ends = list(accumulate((end for _, end in intervals), max, initial=0))
    return [
        span
        for span in candidates
        if running_max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _redact(text: str, spans: Iterable[Span]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def redact_texts(texts: pa.Array, spans_by_text: Sequence[Sequence[Span]]) -> pa.Array:
    """Replace spans with ``[KIND]`` placeholders, merging overlaps. Returns null for texts without spans."""
    redacted = [
        _redact(text.as_py(), spans) if spans else None
        for text, spans in zip(texts, spans_by_text)
    ]
    return pa.array(redacted, pa.string())


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    """Keep only spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listed(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
