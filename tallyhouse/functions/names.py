"""Match keys for grouping the spelling variants of a name."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode blocks containing accented Latin letters, used to map each letter to its unaccented form.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for block in _LATIN_BLOCKS
    for letter in map(chr, block)
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents, whitespace and punctuation. Return null if the result is empty."""
    unaccented = F.translate(
        F.lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.nullif(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""), F.lit(""))


def deletion_variants(name: Column) -> Column:
    """Return the name and its single-character deletions. Names within edit distance 1 share a variant."""
    positions = F.sequence(F.lit(1), F.length(name) + 1)
    return F.array_distinct(
        F.transform(
            positions, lambda position: F.overlay(name, F.lit(""), position, F.lit(1))
        )
    )
