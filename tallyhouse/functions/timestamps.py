"""Strict parsing of event timestamps. They are timezone-naive, so the session time zone never affects results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with up to six fractional digits. A plain cast also accepts zones, whitespace and short forms.
_TIME_FORMAT = r"\A(?!0000)\d{4}-\d\d-\d\d %s(?:\.\d{1,6})?\z"
_TIME_SHAPE_PATTERN = r"\d\d:\d\d:\d\d"
_VALID_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def parse_date_prefix(text: Column) -> Column:
    """Parse the date part of a timestamp string, or return null if invalid. Much cheaper than a full parse."""
    return text.try_cast("date")


def is_valid_timestamp(text: Column) -> Column:
    """Return whether ``text`` is a valid timestamp in the expected format."""
    return (
        text.rlike(_TIME_FORMAT % _VALID_TIME_PATTERN)
        & parse_date_prefix(text).isNotNull()
    )


def timestamp_error_reason(text: Column) -> Column:
    """Return the reason ``text`` fails timestamp validation, or null if it is valid."""
    return (
        F.when(is_valid_timestamp(text), None)
        .when(text.isNull(), "missing_time")
        .when(text == "", "empty_time")
        .when(text.rlike(_TIME_FORMAT % _TIME_SHAPE_PATTERN), "impossible_time")
        .otherwise("malformed_time")
    )


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Floor ``timestamp`` to the start of its ``minutes``-minute bucket, with buckets aligned to midnight.

    ``date_trunc`` would convert through the session time zone and shift timestamps near a DST transition.
    """
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)
