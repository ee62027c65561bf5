"""Detect and redact PII using regex patterns, validators and scores adjusted by context keywords."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import checksums
from tallyhouse.llm.spans import (
    SPANS_TYPE,
    Span,
    redact_texts,
    spans_to_arrow,
    filter_uncovered_spans,
)
from tallyhouse.llm.tasks import make_text_udf, whole_text

_CONTEXT_CHARACTERS = 48
_CUE_GAIN, _COUNTER_CUE_LOSS = 0.35, 0.3
_WORD = regex.compile(r"\p{L}+")

# Context keywords per PII kind in English, German, French and Spanish. Negative keywords suggest a non-PII number.
_EMAIL_KEYWORDS = "email mail contact kontakt courriel correo"
_IP_KEYWORDS = "ip ipv address host client login adresse dirección"
_CARD_KEYWORDS = (
    "card credit debit visa mastercard amex cvv karte kreditkarte carte tarjeta"
)
_PHONE_KEYWORDS = "phone telephone tel call mobile cell fax telefon handy téléphone portable teléfono móvil"
_ACCOUNT_KEYWORDS = "iban account bank transfer konto compte virement cuenta"
_IDENTITY_KEYWORDS = (
    "ssn social security taxpayer nir insee sécurité sociale dni nif identidad"
)
_NEGATIVE_KEYWORDS = frozenset(
    "order invoice serial version build isbn sku tracking rechnung facture factura".split()
)

# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "AD|CZ|ES|PK|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
)


@dataclass(frozen=True)
class Recognizer:
    """Detector for one PII kind. ``hint`` is a cheap prefilter pattern that must occur in every match."""

    kind: str
    pattern: str
    hint: str
    confirm: Callable[[str], bool]
    score: float
    cues: str

    def find(self, text: str) -> Iterator[Span]:
        """Yield validated, leftmost non-overlapping matches. Substrings of a rejected match are not retried."""
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                start, end = match.span()
                context = f"{text[max(start - _CONTEXT_CHARACTERS, 0) : start]} {text[end : end + _CONTEXT_CHARACTERS]}"
                context_words = set(_WORD.findall(context.lower()))
                boost = 0 if context_words.isdisjoint(self.cues.split()) else _CUE_GAIN
                penalty = (
                    0
                    if context_words.isdisjoint(_NEGATIVE_KEYWORDS)
                    else _COUNTER_CUE_LOSS
                )
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(max(self.score + boost - penalty, 0.0), 1.0), 2),
                )


# Always reported, regardless of score. The email pattern is anchored to the start of a run of local-part
# characters or the end of the previous match, which keeps matching linear-time on long runs.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda text: True,
        0.85,
        _EMAIL_KEYWORDS,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]+\.[0-9]",
        checksums.is_ipv4,
        0.6,
        _IP_KEYWORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "([0-9][ -]?){16}",
        lambda text: 16 <= len(checksums.extract_digits(text)) <= 19
        and checksums.passes_luhn(text),
        0.65,
        _CARD_KEYWORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda text: 8 <= len(checksums.extract_digits(text)) <= 15,
        0.6,
        _PHONE_KEYWORDS,
    ),
)

# Reported only if they reach ``min_score``. Kinds with weak or no validation need a context keyword to reach 0.5.
SCORED_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"\b(?:{_IBAN_PATTERN})\b",
        "[A-Z]{2}[0-9]{2}",
        checksums.is_iban,
        0.85,
        _ACCOUNT_KEYWORDS,
    ),
    Recognizer(
        "fr_nir",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        "([0-9] ?){15}",
        checksums.is_french_nir,
        0.6,
        _IDENTITY_KEYWORDS,
    ),
    # Card numbers with 13 to 15 digits, and card numbers followed by other digits, such as an expiry date.
    Recognizer(
        "other_card",
        r"\b(?:3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}|4[0-9]{12}|[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3})\b",
        "([0-9][ -]?){13}",
        checksums.passes_luhn,
        0.4,
        _CARD_KEYWORDS,
    ),
    Recognizer(
        "es_dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        "[0-9]{8}-?[A-Z]",
        checksums.is_spanish_dni,
        0.5,
        _IDENTITY_KEYWORDS,
    ),
    Recognizer(
        "us_ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "-[0-9]{2}-",
        checksums.is_us_ssn,
        0.4,
        _IDENTITY_KEYWORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,5}){0,3}(?![\w-])",
        "[0-9]{2}[ )./-]+[0-9]{2}",
        lambda text: 7 <= len(checksums.extract_digits(text)) <= 12,
        0.25,
        _PHONE_KEYWORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        "[0-9A-Fa-f]{4}:",
        checksums.is_ipv6,
        0.6,
        _IP_KEYWORDS,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)
_RECOGNIZERS = BASE_RECOGNIZERS + SCORED_RECOGNIZERS


def detect_pii_spans(texts: pa.Array, min_score: float = 0.5) -> list[list[Span]]:
    """Return the PII spans for each text, ordered by recognizer and then by start offset."""
    spans_by_text = [[] for _ in range(len(texts))]
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(
            texts, "|".join(recognizer.hint for recognizer in _RECOGNIZERS)
        )
    )
    candidate_texts = texts.take(candidate_rows)
    for recognizer in _RECOGNIZERS:
        matches_hint = pc.match_substring_regex(candidate_texts, recognizer.hint)
        for row, text in zip(
            candidate_rows.filter(matches_hint).to_pylist(),
            candidate_texts.filter(matches_hint).to_pylist(),
        ):
            spans = recognizer.find(text)
            if recognizer.kind not in BASE_KINDS:
                spans = filter_uncovered_spans(
                    (span for span in spans if span.score >= min_score),
                    spans_by_text[row],
                )
            spans_by_text[row] += spans
    return spans_by_text


def find_pii(
    docs: DataFrame,
    text_column: str = "text",
    spans_column: str = "spans",
    min_score: float = 0.5,
) -> DataFrame:
    """Scan each full text and add a column of PII spans with ``kind``, ``start``, ``end`` and ``score``.

    ``BASE_KINDS`` are always reported, even when they overlap. Other kinds must reach ``min_score`` and
    are dropped if contained in a previously detected span. Does not shuffle.

    Null and empty texts have no spans. Every row is scanned, including duplicates. An existing
    ``spans_column`` is overwritten.
    """
    detect_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: spans_to_arrow(detect_pii_spans(texts, min_score)),
        SPANS_TYPE,
    )
    return docs.withColumn(spans_column, detect_udf(whole_text(text_column)))


def redact_pii(
    docs: DataFrame, text_column: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Replace each ``find_pii`` span with its kind, e.g. ``[EMAIL]``. Nulls and texts without PII are unchanged."""
    redact_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: redact_texts(texts, detect_pii_spans(texts, min_score)),
        "string",
    )
    return docs.withColumn(
        text_column, F.coalesce(redact_udf(whole_text(text_column)), text_column)
    )
