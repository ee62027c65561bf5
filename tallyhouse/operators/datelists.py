"""Date lists: the distinct days on which each entity was active, newest first.

Each task deduplicates its events to distinct days before they are grouped by entity, so even a hot key
such as a crawler contributes no more rows per task than there are days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bitmasks import shift_mask, datelist_to_int, day_bit_weight
from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.periods import as_date, period_range
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.tiles import TILE_FIRST, TILE_LAST, plan_tiles, tile_columns
from tallyhouse.scratch import checkpoint

_DAYS_PER_WORD = 64
_DATE_BYTES = 4


@dataclass(frozen=True)
class DateListSpec:
    """Column names for a date list table.

    Attributes:
        keys: The columns that identify an entity.
        dates: The entity's array of active days.
        mask: The date list packed into an integer bitmask.
        day: The event date.
        snapshot_day: The as-of date of a stored list.
    """

    keys: tuple[str, ...]
    dates: str = "dates"
    mask: str = "datelist_int"
    day: str = "event_date"
    snapshot_day: str = "today_date"


@dataclass(frozen=True)
class ActivityLog:
    """Every entity's full date list, plus the first and last event dates (both None if there are no events)."""

    datelists: DataFrame
    spec: DateListSpec
    first_day: date | None
    last_day: date | None


def _pack_days(
    events_df: DataFrame, group_columns: Sequence[str], day_column: str
) -> DataFrame:
    """Pack each group's distinct days into 64-bit bitmap words, one row per word."""
    position = F.pmod(F.unix_date(day_column), F.lit(_DAYS_PER_WORD))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), position)
    return events_df.groupBy(
        *group_columns, F.date_sub(day_column, position).alias("_word_start")
    ).agg(F.bit_or(bit).alias("_word"))


def _unpack_days(
    packed_df: DataFrame, group_columns: Sequence[str], day_column: str
) -> DataFrame:
    """Expand the bitmap words from ``_pack_days`` back into one row per day."""
    return (
        packed_df.withColumn(
            "_position", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WORD - 1)))
        )
        .filter(F.getbit("_word", "_position") == 1)
        .select(
            *group_columns, F.date_add("_word_start", "_position").alias(day_column)
        )
    )


def daily_activity(
    events_df: DataFrame,
    spec: DateListSpec,
    lookup: DataFrame | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Reduce events to rows of entity keys and day, joining ``lookup`` for any key columns the events lack.

    An event counts once per distinct lookup match, so the result may contain duplicates. Events that match
    no entity are kept with null keys, because they still show which days have been loaded.
    Days are packed into bitmaps before the join, so it shuffles rows per visitor rather than per visit.
    """
    if lookup is None:
        return events_df.select(*spec.keys, spec.day).distinct()
    event_keys = [key for key in spec.keys if key in events_df.columns]
    lookup_keys = [key for key in spec.keys if key not in event_keys]
    packed_df = _pack_days(events_df, list(dict.fromkeys([*event_keys, *on])), spec.day)
    joined_df = lookup_join(
        packed_df, lookup.select(*on, *lookup_keys).distinct(), on, "left"
    )
    return _unpack_days(joined_df, spec.keys, spec.day)


def _group_days(activity_df: DataFrame, spec: DateListSpec) -> DataFrame:
    sorted_dates = F.sort_array(F.collect_set(spec.day), asc=False)
    return activity_df.groupBy(*spec.keys).agg(sorted_dates.alias(spec.dates))


def collect_datelists(activity_df: DataFrame, spec: DateListSpec) -> DataFrame:
    """Aggregate the output of ``daily_activity`` to one row per entity with its date list."""
    return _group_days(activity_df.filter(~any_null(spec.keys)), spec)


def build_activity_log(activity_df: DataFrame, spec: DateListSpec) -> ActivityLog:
    """Compute ``collect_datelists`` and the overall date range in a single pass over the events."""
    grouped_df = checkpoint(_group_days(activity_df, spec))
    first_day, last_day = grouped_df.agg(
        F.min(F.array_min(spec.dates)), F.max(F.array_max(spec.dates))
    ).first()
    return ActivityLog(
        grouped_df.filter(~any_null(spec.keys)), spec, first_day, last_day
    )


def active_spans(
    datelists_df: DataFrame, spec: DateListSpec, through: date | Column | None
) -> DataFrame:
    """Explode date lists to one row per entity and active day, without a shuffle.

    Adds the day, its zero-based ``position`` in the list, the entity's ``previous_day`` and ``next_day``
    of activity, and ``span_end``: the day before ``next_day`` or ``through``, whichever is earlier.
    """
    position = F.col("position")
    return (
        datelists_df.select("*", F.posexplode(spec.dates).alias("position", spec.day))
        .withColumns(
            {
                "previous_day": F.get(spec.dates, position + 1),
                "next_day": F.get(spec.dates, position - 1),
            }
        )
        .withColumn("span_end", F.least(F.col("next_day") - 1, as_date(through)))
    )


def _split_into_tiles(
    datelists_df: DataFrame,
    spec: DateListSpec,
    through: date | Column | None,
    since: date | Column | None = None,
) -> DataFrame:
    first_day = F.greatest(F.element_at(spec.dates, -1), as_date(since))
    last_day = as_date(through)
    tiling = plan_tiles(
        datelists_df,
        spec.keys,
        first_day,
        last_day,
        list_bytes=F.size(spec.dates) * _DATE_BYTES,
    )
    return tiling.cut(datelists_df, first_day, last_day)


def _explode_days(
    spans_df: DataFrame,
    spec: DateListSpec,
    since: date | Column | None,
    span_columns: dict[str, Column],
) -> DataFrame:
    """Explode each span to one row per day from ``since`` on. ``span_columns`` are evaluated once per span."""
    first_day = F.greatest(spec.day, as_date(since))
    last_day = F.col("span_end")
    days = F.explode(period_range(first_day, last_day))
    return (
        spans_df.filter(first_day <= last_day)
        .withColumns(span_columns)
        .withColumn(spec.snapshot_day, days)
    )


def datelist_backfill(
    datelists_df: DataFrame,
    spec: DateListSpec,
    through: date | Column | None,
    since: date | Column | None = None,
) -> DataFrame:
    """Backfill daily snapshots of each entity's date list from its first active day, or ``since``, up to ``through``.

    Other columns pass through, and there is no shuffle.
    """
    dates_as_of = F.slice(spec.dates, F.col("position") + 1, F.size(spec.dates))
    dense_df = _explode_days(
        active_spans(datelists_df, spec, through),
        spec,
        since,
        {spec.dates: dates_as_of},
    )
    return dense_df.select(*datelists_df.columns, spec.snapshot_day)


def tiled_datelist_backfill(
    datelists_df: DataFrame,
    spec: DateListSpec,
    through: date | Column | None,
    since: date | Column | None = None,
) -> DataFrame:
    """Compute ``datelist_backfill``, partitioned into tiles for writing.

    ``datelists_df`` is scanned first to size the tiles, so it should be cheap to read.
    """
    dense_df = datelist_backfill(
        _split_into_tiles(datelists_df, spec, through, since),
        spec,
        F.col(TILE_LAST),
        F.col(TILE_FIRST),
    )
    return dense_df.drop(TILE_FIRST, TILE_LAST)


def datelist_as_of(datelists_df: DataFrame, spec: DateListSpec, day: date) -> DataFrame:
    """Return the snapshot for ``day`` from date lists that are complete through at least that day."""
    return datelists_df.filter(F.element_at(spec.dates, -1) <= day).select(
        *spec.keys,
        F.filter(spec.dates, lambda active_day: active_day <= day).alias(spec.dates),
        F.lit(day).alias(spec.snapshot_day),
    )


def extend_datelists(
    datelists_df: DataFrame, activity_df: DataFrame, spec: DateListSpec
) -> DataFrame:
    """Merge the days in ``activity_df`` into each entity's date list, keeping it sorted and deduplicated."""
    incoming_df = activity_df.filter(~any_null(spec.keys)).select(
        *spec.keys, F.array(spec.day).alias(spec.dates)
    )
    merged_dates = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(spec.dates))), asc=False
    )
    return (
        datelists_df.select(*spec.keys, spec.dates)
        .unionByName(incoming_df)
        .groupBy(*spec.keys)
        .agg(merged_dates.alias(spec.dates))
    )


def datelist_step(
    previous_df: DataFrame, activity_df: DataFrame, spec: DateListSpec, day: date
) -> DataFrame:
    """Incrementally compute the snapshot for ``day`` from the previous day's snapshot and the activity on ``day``."""
    extended_df = extend_datelists(
        previous_df, activity_df.filter(F.col(spec.day) == day), spec
    )
    return extended_df.withColumn(spec.snapshot_day, F.lit(day))


def changed_datelists(
    datelists_df: DataFrame,
    incoming_df: DataFrame,
    spec: DateListSpec,
    keep_others: bool = False,
) -> DataFrame:
    """Merge in ``incoming_df`` and return the date lists that gained a day, or all lists if ``keep_others`` is set.

    ``first_added`` is the earliest added day, or null for an unchanged list. ``first_known`` is the earliest
    day in the existing list, or null for a new entity.
    """
    existing_df = datelists_df.select(*spec.keys, F.col(spec.dates).alias("_known"))
    existing_dates, incoming_dates = (
        F.coalesce(name, F.array().cast("array<date>"))
        for name in ("_known", spec.dates)
    )
    merged_df = incoming_df.join(
        existing_df, list(spec.keys), "full" if keep_others else "left"
    ).select(
        *spec.keys,
        F.sort_array(F.array_union(incoming_dates, existing_dates), asc=False).alias(
            spec.dates
        ),
        F.array_min(F.array_except(incoming_dates, existing_dates)).alias(
            "first_added"
        ),
        F.array_min(existing_dates).alias("first_known"),
    )
    return merged_df if keep_others else merged_df.filter(F.isnotnull("first_added"))


def activity_matrix(activity_log: ActivityLog, as_of: date, top_bit: int) -> DataFrame:
    """Return one row per entity seen by ``as_of`` and ``series_date``, with that day's bit ``weight`` or 0.

    The series starts one day before the log's first day. Each row generates its own date spine, so no join is needed.
    """
    spec, as_of_col = activity_log.spec, F.lit(as_of)
    weight = F.col("_mask").bitwiseAND(
        day_bit_weight(F.datediff(as_of_col, "series_date"), top_bit)
    )
    return (
        datelist_as_of(activity_log.datelists, spec, as_of)
        .withColumn("_mask", datelist_to_int(F.col(spec.dates), as_of_col, top_bit))
        .withColumn(
            "series_date",
            F.explode(
                period_range(
                    as_date(activity_log.first_day) - 1, as_date(activity_log.last_day)
                )
            ),
        )
        .select(*spec.keys, "series_date", weight.alias("weight"))
    )


def bitmask_backfill(
    datelists_df: DataFrame,
    spec: DateListSpec,
    through: date | Column,
    top_bit: int,
    since: date | Column | None = None,
) -> DataFrame:
    """Backfill each entity's daily bitmask from its first active day, or ``since``, up to ``through``.

    The mask is packed once per active day and only shifted for the inactive days that follow.
    """
    packed_mask = datelist_to_int(
        F.slice(spec.dates, F.col("position") + 1, top_bit + 1),
        F.col(spec.day),
        top_bit,
    )
    dense_df = _explode_days(
        active_spans(datelists_df, spec, through), spec, since, {spec.mask: packed_mask}
    )
    shifted_mask = shift_mask(F.col(spec.mask), F.datediff(spec.snapshot_day, spec.day))
    return dense_df.select(
        *spec.keys,
        spec.snapshot_day,
        shifted_mask.alias(spec.mask),
        *tile_columns(datelists_df),
    )


def tiled_bitmask_backfill(
    datelists_df: DataFrame, spec: DateListSpec, through: date | Column, top_bit: int
) -> DataFrame:
    """Compute ``bitmask_backfill``, partitioned into tiles for writing.

    ``datelists_df`` is scanned first to size the tiles, so it should be cheap to read.
    """
    return bitmask_backfill(
        _split_into_tiles(datelists_df, spec, through),
        spec,
        F.col(TILE_LAST),
        top_bit,
        F.col(TILE_FIRST),
    )


def bitmask_step(
    previous_df: DataFrame,
    activity_df: DataFrame,
    spec: DateListSpec,
    day: date,
    top_bit: int,
) -> DataFrame:
    """Incrementally compute each entity's bitmask for ``day`` from the previous day's and any activity up to ``day``."""
    day_col = F.lit(day)
    shifted_df = previous_df.select(
        *spec.keys, F.shiftright(spec.mask, 1).alias(spec.mask)
    )
    active_df = activity_df.filter((F.col(spec.day) <= day_col) & ~any_null(spec.keys))
    return (
        shifted_df.union(
            active_df.select(
                *spec.keys, day_bit_weight(F.datediff(day_col, spec.day), top_bit)
            )
        )
        .groupBy(*spec.keys)
        .agg(day_col.alias(spec.snapshot_day), F.bit_or(spec.mask).alias(spec.mask))
    )
