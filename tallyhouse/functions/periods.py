"""Helpers for periods: the years, seasons or days by which tables are incrementally loaded.

Spark supports adding an integer to both dates and numbers, so the operators handle both period types the same way.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Period = int | date


def shift_period(period: Period, offset: int) -> Period:
    """Shift ``period`` forward by ``offset`` periods, or backward if ``offset`` is negative."""
    return (
        period + timedelta(days=offset) if isinstance(period, date) else period + offset
    )


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def as_date(day: date | Column | None) -> Column:
    """Convert ``day`` to a date column. Accepts None, such as the min or max date of an empty table."""
    return F.lit(day).cast("date")


def periods_between(start: Column, end: Column) -> Column:
    """Return the number of periods from ``start`` to ``end``."""
    return (end - start).cast("int")


def period_range(start: Column, end: Column) -> Column:
    """Return an array of periods from ``start`` to ``end``, inclusive, or null if ``sequence`` would descend."""
    return F.when(start <= end, F.sequence(start, end))
