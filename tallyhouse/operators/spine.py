"""Densification of sparse time series: period spines, forward fill and gap detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.periods import Period, period_range, shift_period
from tallyhouse.operators.tiles import TILE_FIRST, TILE_LAST, Tiling


def latest_period(df: DataFrame, period_col: str) -> Column:
    """Return the latest period in ``df`` as a scalar subquery, which is null if there is none."""
    return df.agg(F.max(period_col)).scalar()


def closing_period(periods: DataFrame) -> list[Period]:
    """Return the final period of a snapshot table: the one after the latest in the single-column ``periods``.

    The result is a one-element list, or an empty list if there are no periods.
    """
    (max_period,) = periods.agg(F.max(periods[0])).first()
    return [] if max_period is None else [shift_period(max_period, 1)]


def period_spine(df: DataFrame, period_col: str, lead_in: int = 0) -> DataFrame:
    """Generate one row per period, from ``lead_in`` periods before the earliest in ``df`` through the latest."""
    range_df = df.agg(
        period_range(F.min(period_col) - lead_in, F.max(period_col)).alias("periods")
    )
    return range_df.select(F.explode("periods").alias(period_col))


def with_span_end(
    df: DataFrame, keys: Sequence[str], period_col: str, through: Period | Column
) -> DataFrame:
    """Add the key's ``next_period`` to each row, and ``span_end``: the period before that, capped at ``through``."""
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    span_end = F.least(F.col("next_period") - 1, F.lit(through))
    return df.withColumn("next_period", next_period).withColumn("span_end", span_end)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    through: Period | Column,
    into: str,
    tiling: Tiling | None = None,
) -> DataFrame:
    """Repeat each row for its own period and the missing periods after it, up to ``through``.

    ``df`` must have one row per key and period. The dense period is written to the column ``into``, while
    ``period_col`` retains the source row's period. This avoids looping with one join per period.
    Pass a ``tiling`` that extends to ``through`` to partition the result for writing.
    """
    spans = with_span_end(df, keys, period_col, through)
    first = F.col(period_col)
    last = F.col("span_end")
    if tiling is not None:
        spans = tiling.cut(spans, first, last)
        first = F.col(TILE_FIRST)
        last = F.col(TILE_LAST)
    dense_df = spans.withColumn(into, F.explode(period_range(first, last)))
    return dense_df.drop("next_period", "span_end", TILE_FIRST, TILE_LAST)


def find_gaps(
    df: DataFrame, keys: Sequence[str], period_col: str, through: Period | Column
) -> DataFrame:
    """Find each key's ranges of missing periods, from its first period up to ``through``.

    ``df`` must have one row per key and period. Returns the keys, ``gap_start``, ``gap_end`` and
    ``is_open``, which is true if no later row closes the gap.
    """
    return (
        with_span_end(df.select(*keys, period_col), keys, period_col, through)
        .filter(F.col("span_end") > F.col(period_col))
        .select(
            *keys,
            (F.col(period_col) + 1).alias("gap_start"),
            F.col("span_end").alias("gap_end"),
            F.col("next_period").isNull().alias("is_open"),
        )
    )
