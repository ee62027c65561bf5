"""Null-safe comparisons and sort orders over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, (F.col(column).isNull() for column in columns))


def all_null_safe_equal(column_pairs: Iterable[tuple[str, str]]) -> Column:
    """Return whether the columns in every pair are equal or both null. The result is never null."""
    return reduce(
        and_, (F.col(left).eqNullSafe(F.col(right)) for left, right in column_pairs)
    )


def desc_nulls_last_order(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [F.desc_nulls_last(column) for column in columns]
