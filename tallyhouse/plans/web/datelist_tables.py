"""Full, incremental and late-data loads shared by the daily user and host date list tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.periods import as_date, date_range, shift_period
from tallyhouse.operators.datelists import (
    DateListSpec,
    build_activity_log,
    changed_datelists,
    collect_datelists,
    datelist_as_of,
    datelist_step,
    extend_datelists,
    tiled_datelist_backfill,
)
from tallyhouse.operators.tiles import TILE_COLUMN
from tallyhouse.plans.web.events import events_within
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.tables import DeliveryMarker, Table


def _daily_load_marker(day: date) -> DeliveryMarker:
    """Return the marker for a snapshot that includes its own day's events, unlike a full rebuild's last snapshot."""
    return DeliveryMarker("events through", day.toordinal())


@dataclass(frozen=True)
class DateListLoader:
    """Loads a date list ``table`` from events, using ``activity`` to reduce them to entity keys and active dates."""

    table: Table
    spec: DateListSpec
    activity: Callable[[DataFrame], DataFrame]

    def snapshots(self, events: DataFrame) -> DataFrame:
        """Return all daily snapshots through the day after the latest event."""
        return self.tiled_snapshots(events).drop(TILE_COLUMN)

    def tiled_snapshots(self, events: DataFrame) -> DataFrame:
        """Return the ``snapshots`` rows partitioned for writing, including the tile column."""
        log = build_activity_log(self.activity(events), self.spec)
        return tiled_datelist_backfill(
            log.datelists, self.spec, through=as_date(log.last_day) + 1
        )

    def rebuild(self, events: DataFrame, through: date | None = None) -> None:
        """Overwrite the table with all snapshots, or only those up to ``through`` if given."""
        if through is None:
            self.table.replace(self.tiled_snapshots(events))
        else:
            snapshots = tiled_datelist_backfill(
                checkpoint(self._datelists(events, through)), self.spec, through
            )
            self.table.replace(snapshots, _daily_load_marker(through), [through])

    def seed(self, events: DataFrame, day: date) -> None:
        """Write the snapshot for ``day`` from all events up to that date, to bootstrap incremental loads."""
        self._publish(
            self._datelists(events, day).withColumn(self.spec.snapshot_day, F.lit(day)),
            day,
        )

    def load_day(self, events: DataFrame, day: date) -> None:
        """Write the snapshot for ``day`` by merging that day's events into the previous snapshot."""
        activity = self.activity(events_within(events, day, day))
        self._publish(
            datelist_step(self.table.read_previous(day), activity, self.spec, day), day
        )

    def catch_up(
        self, events: DataFrame, through: date, max_days: int | None = None
    ) -> list[date]:
        """Load at most ``max_days`` days after the last complete day, up to ``through``, and return the dates loaded.

        Events are merged into the date lists once for the whole range. Snapshots are then committed
        one at a time in date order, so an interrupted run loses only the day it was writing.
        """
        last_day = self.table.last_period()
        last_complete_day = (
            last_day
            if self.table.has(_daily_load_marker(last_day))
            else shift_period(last_day, -1)
        )
        missing_days = date_range(shift_period(last_complete_day, 1), through)[
            :max_days
        ]
        if not missing_days:
            return []
        activity = self.activity(
            events_within(events, missing_days[0], missing_days[-1])
        )
        # Unlike a checkpoint, persist() preserves partitioning by entity, avoiding a shuffle for each day's key check.
        datelists = extend_datelists(
            self.table.read_snapshot(last_complete_day), activity, self.spec
        ).persist()
        try:
            for day in missing_days:
                self._publish(datelist_as_of(datelists, self.spec, day), day)
        finally:
            datelists.unpersist()
        return missing_days

    def repair(self, late_events: DataFrame) -> DataFrame:
        """Upsert late-arriving events into published snapshots and return the written rows with their ``change`` type.

        Only the latest snapshot is read, because every earlier date list is a suffix of the latest one.
        Only changed rows are written.
        """
        through = self.table.last_period()
        first_stored_day = self.table.periods()[0]
        latest_snapshot = self.table.read([through])
        changed = checkpoint(
            changed_datelists(
                latest_snapshot, self._datelists(late_events, through), self.spec
            )
        )
        since = F.col("first_added")
        if not latest_snapshot.filter(
            F.array_min(self.spec.dates) < first_stored_day
        ).isEmpty():
            # The table was seeded mid-history, so a snapshot before the seed would contain only the changed entities.
            since = F.greatest(since, F.lit(first_stored_day))
        upserts = tiled_datelist_backfill(changed, self.spec, through, since)
        self.table.upsert(upserts)
        is_update = F.col(self.spec.snapshot_day) >= F.col("first_known")
        return upserts.select(
            *self.table.spec.columns,
            F.when(is_update, "update").otherwise("insert").alias("change"),
        )

    def _datelists(self, events: DataFrame, through: date) -> DataFrame:
        return collect_datelists(
            self.activity(events_within(events, last_day=through)), self.spec
        )

    def _publish(self, snapshot: DataFrame, day: date) -> None:
        self.table.replace_periods(snapshot, [day], _daily_load_marker(day))
