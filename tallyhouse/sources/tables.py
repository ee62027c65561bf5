"""Versioned Parquet tables with atomic commits.

Spark writes every load to a new directory. A small JSON manifest then commits it by listing the
directories that make up the table, so a job that fails midway leaves the previous version readable::

    <table>/data/load=<version>-<random>/<partition column>=<value>/part-*.parquet
    <table>/versions/<version>.json

Files are never overwritten, and only ``purge_own_loads`` deletes them. A table supports one writer at a
time and any number of concurrent readers.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyhouse.functions.periods import Period, shift_period
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.joins import build_key_filter, null_safe_join
from tallyhouse.scratch import scratch_path
from tallyhouse.sources import files
from tallyhouse.sources.specs import TableSpec, reporting_violations

# Tiered compaction: this many loads of a partition at one level are merged into one load at the next. Both the
# directories per partition and the write amplification therefore grow logarithmically with the number of batches.
LOADS_PER_MERGE = 8
# Snapshots repeat their arrays in every period, so they dominate the size of a load on disk.
_COMPRESSION = "zstd"
_UNPARTITIONED = ""
_PartitionFolders = dict[str, list[tuple[str, int]]]

_log = logging.getLogger(__name__)


class MissingSnapshot(LookupError):
    """A snapshot that a load depends on is missing. Treating it as empty would silently reset all history."""


class DeliveryMarker(NamedTuple):
    """Identifies an input batch. It is committed with the resulting rows so that replays can be detected."""

    feed: str
    sequence: int = 0


@dataclass
class _TableVersion:
    """A manifest: each partition's directories (oldest first) with their compaction levels, and each feed's last batch."""

    number: int = 0
    loads: _PartitionFolders = field(default_factory=dict)
    feeds: dict[str, int] = field(default_factory=dict)


class Table:
    """A versioned table. Every write is validated against the constraints of its spec before it is committed."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._seen_version = 0
        self._own_loads: set[str] = set()

    def version(self) -> int:
        """Return the number of commits so far, or 0 if the table does not exist."""
        return self._current().number

    def periods(self) -> list[Period]:
        """Return the committed periods in ascending order, including empty ones."""
        is_date = self.spec.struct[self.spec.period].dataType == DateType()
        return sorted(
            map(date.fromisoformat if is_date else int, self._current().loads)
        )

    def last_period(self) -> Period:
        """Return the latest committed period. Raises ``MissingSnapshot`` if there is none."""
        committed_periods = self.periods()
        if not committed_periods:
            raise MissingSnapshot(
                f"{self.spec.name} has no snapshot yet; seed or rebuild it first."
            )
        return committed_periods[-1]

    def feeds(self) -> set[str]:
        """Return the feeds that have committed a batch since the table was last replaced."""
        return set(self._current().feeds)

    def has(self, delivery: DeliveryMarker) -> bool:
        """Return whether ``delivery`` has already been committed."""
        last_sequence = self._current().feeds.get(delivery.feed, -1)
        if delivery.sequence < last_sequence:
            raise ValueError(
                f"{self.spec.name} is at delivery {last_sequence} of {delivery.feed}, past {delivery.sequence}."
            )
        return delivery.sequence == last_sequence

    def read(self, periods: Iterable[Period] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``periods``. A table that does not exist yet reads as empty.

        The result is pinned to the current version and is unaffected by later writes.
        """
        return self._read(self._loads_of(periods))

    def read_for(
        self,
        incoming_df: DataFrame,
        column: str,
        periods: Iterable[Period] | None = None,
    ) -> DataFrame:
        """Read the rows needed for a merge: a superset of those that match ``incoming_df`` on ``column``.

        The scan is pruned to the buckets of ``incoming_df``, or else to ``periods``. If the batch has few keys,
        a key filter is also applied during the scan, so the merge shuffles only the remaining rows.
        """
        if not self.version():
            return self.spec.empty(self.spark)
        if self.spec.bucket:
            periods = [
                bucket
                for (bucket,) in incoming_df.select(F.expr(self.spec.bucket))
                .distinct()
                .collect()
            ]
        keys_df = incoming_df.select(
            F.col(column).cast(self.spec.struct[column].dataType)
        )
        return self._read(self._loads_of(periods), build_key_filter(keys_df, column))

    def read_delivery(self, feed: str) -> tuple[DataFrame, DataFrame]:
        """Return the table as of just before the first batch of ``feed``, and the rows written by that batch."""
        previous_loads, added_loads = self._loads_around(feed)
        return self._read(previous_loads), self._read(added_loads)

    def revised_partitions(self, feed: str) -> list[str]:
        """Return the names of the partitions that have rows in both results of ``read_delivery``. Reads only metadata."""
        previous_loads, added_loads = self._loads_around(feed)
        return sorted(
            partition
            for partition, loads in added_loads.items()
            if loads and previous_loads.get(partition)
        )

    def read_snapshot(self, period: Period) -> DataFrame:
        """Read the snapshot for ``period``. Raises ``MissingSnapshot`` if it has not been committed."""
        if period not in self.periods():
            raise MissingSnapshot(f"{self.spec.name} has no snapshot for {period}.")
        return self.read([period])

    def read_previous(self, period: Period) -> DataFrame:
        """Read the snapshot immediately before ``period``, or an empty DataFrame if no earlier period is stored."""
        if all(stored >= period for stored in self.periods()):
            return self.spec.empty(self.spark)
        return self.read_snapshot(shift_period(period, -1))

    def replace(
        self,
        rows: DataFrame,
        delivery: DeliveryMarker | None = None,
        periods: Iterable[Period] = (),
    ) -> None:
        """Overwrite the table with ``rows``, creating it if needed. ``periods`` are committed even if empty."""
        version = _TableVersion(self.version())
        version.loads = self._write(rows, version, periods)
        self._publish(version, delivery)

    def replace_snapshots(
        self,
        rows: DataFrame,
        delivery: DeliveryMarker,
        get_end_periods: Callable[[], Iterable[Period]],
    ) -> None:
        """Overwrite the table with snapshots that carry every entity forward to the period from ``get_end_periods``.

        That period is committed even if empty. Non-empty input always includes it, so the callback is invoked
        only when there are no rows.
        """
        version = _TableVersion(self.version())
        version.loads = self._write(rows, version) or {
            str(period): [] for period in get_end_periods()
        }
        self._publish(version, delivery)

    def replace_periods(
        self,
        rows: DataFrame,
        periods: Iterable[Period],
        delivery: DeliveryMarker | None = None,
    ) -> None:
        """Overwrite the partitions for ``periods`` with ``rows``, leaving all other partitions untouched."""
        version = self._current()
        target_partitions = [str(period) for period in periods]
        new_loads = self._write(rows, version, target_partitions)
        if unexpected_partitions := new_loads.keys() - set(target_partitions):
            raise ValueError(
                f"Rows for {self.spec.name} lie outside the replaced periods: {sorted(unexpected_partitions)}."
            )
        version.loads |= new_loads
        self._publish(version, delivery)

    def append(self, rows: DataFrame, delivery: DeliveryMarker) -> None:
        """Append rows to a table without a key. Does nothing if ``delivery`` has already been committed."""
        if self.spec.key:
            raise ValueError(
                f"Appending could repeat the key of {self.spec.name}; use upsert."
            )
        if not self.has(delivery):
            self._add(rows, delivery)

    def upsert(
        self,
        rows: DataFrame,
        delivery: DeliveryMarker | None = None,
        periods: Iterable[Period] = (),
        laid_out: bool = False,
    ) -> None:
        """Insert rows with new keys and replace rows with existing keys. A row must not move between partitions.

        This is merge-on-read: only ``rows`` are written, and they override older rows at read time. ``periods``
        are committed even if empty. Set ``laid_out`` if the rows are already partitioned for storage: they are
        written without repartitioning and validated from the uncommitted files, so validation shuffles only keys.
        """
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key to upsert on; use append.")
        self._add(rows, delivery, periods, laid_out)

    def expire_before(self, period: Period) -> None:
        """Drop periods before ``period`` from the manifest. A cumulative table needs only the latest for its next load."""
        version = self._current()
        version.loads = self._loads_of(
            stored for stored in self.periods() if stored >= period
        )
        self._publish(version, None)

    def folders(self, period: Period) -> list[str]:
        """Return the data directories for ``period``."""
        return [
            self._data(folder)
            for folder, _ in self._current().loads.get(str(period), [])
        ]

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned loads, for a retention job to delete once no reader or writer uses them."""
        active_loads = {
            folder.partition("/")[0]
            for loads in self._current().loads.values()
            for folder, _ in loads
        }
        return [
            self._data(load)
            for load in files.list_names(self.spark, self._data())
            if load not in active_loads
        ]

    def purge_own_loads(self) -> list[str]:
        """Delete unreferenced data written by this instance. Readers of older versions lose their files.

        Returns the unreferenced load and partition directories of other writers, which are not deleted.
        """
        active_folders = {
            folder for loads in self._current().loads.values() for folder, _ in loads
        }
        skipped_folders = []
        for load in files.list_names(self.spark, self._data()):
            if load in active_folders:
                continue
            partitions = {
                f"{load}/{name}"
                for name in files.list_names(self.spark, self._data(load))
            }
            for folder in map(
                self._data,
                (
                    sorted(partitions - active_folders)
                    if partitions & active_folders
                    else [load]
                ),
            ):
                if load in self._own_loads:
                    file_system, path = files.resolve_path(self.spark, folder)
                    if not file_system.delete(path, True):
                        raise OSError(f"{folder} could not be removed.")
                else:
                    skipped_folders.append(folder)
        return skipped_folders

    def _data(self, *parts: str) -> str:
        return posixpath.join(self.path, "data", *parts)

    def _version_file(self, number: int) -> str:
        return posixpath.join(self.path, "versions", f"{number:010d}.json")

    def _current(self) -> _TableVersion:
        # A stream commits many versions, so list the directory once and afterwards only probe for the next version.
        if not self._seen_version:
            manifest_names = files.list_names(
                self.spark, posixpath.join(self.path, "versions")
            )
            if not manifest_names:
                return _TableVersion()
            self._seen_version = int(manifest_names[-1].removesuffix(".json"))
        while files.exists(self.spark, self._version_file(self._seen_version + 1)):
            self._seen_version += 1
        return self._version(self._seen_version)

    def _version(self, number: int) -> _TableVersion:
        return (
            _TableVersion(
                **json.loads(files.read_text(self.spark, self._version_file(number)))
            )
            if number
            else _TableVersion()
        )

    def _loads_of(self, partitions: Iterable[Period] | None) -> _PartitionFolders:
        loads = self._current().loads
        return (
            loads
            if partitions is None
            else {name: loads.get(name, []) for name in map(str, partitions)}
        )

    def _loads_around(self, feed: str) -> tuple[_PartitionFolders, _PartitionFolders]:
        """Return the table's loads just before the first batch of ``feed``, and the loads added by that batch."""
        before = after = self._current()
        while feed in before.feeds:
            after, before = before, self._version(before.number - 1)
        added_loads = {
            partition: [
                load for load in loads if load not in before.loads.get(partition, [])
            ]
            for partition, loads in after.loads.items()
        }
        return before.loads, added_loads

    def _read(
        self,
        partitions: _PartitionFolders,
        scan_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        def scan(load_slice: slice) -> DataFrame:
            reader = self.spark.read.schema(f"{self.spec.schema}, load string").option(
                "basePath", self._data()
            )
            paths = [
                self._data(folder)
                for loads in partitions.values()
                for folder, _ in loads[load_slice]
            ]
            return scan_filter(reader.parquet(*paths))

        max_loads = max(map(len, partitions.values()), default=0)
        if max_loads == 0:
            return self.spec.empty(self.spark)
        if max_loads == 1 or not self.spec.key:
            return scan(slice(None)).select(self.spec.columns)
        updates_df = scan(slice(1, None))
        unchanged_df = null_safe_join(
            scan(slice(1)), updates_df, self.spec.key, "left_anti"
        )
        latest_df = (
            updates_df
            if max_loads == 2
            else deduplicate(updates_df, self.spec.key, [F.desc("load")])
        )
        return unchanged_df.unionByName(latest_df).select(self.spec.columns)

    def _write(
        self,
        rows: DataFrame,
        version: _TableVersion,
        periods: Iterable[Period | str] = (),
        laid_out: bool = False,
    ) -> _PartitionFolders:
        """Write an uncommitted load and return its directories by partition, with an entry for each of ``periods``."""
        load = f"load={version.number + 1:010d}-{uuid.uuid4().hex[:8]}"
        rows = (
            self.spec.conform(rows).select(self.spec.columns)
            if laid_out
            else self.spec.enforce(rows)
        )
        writer = self.spec.lay_out(rows).write.option(
            "maxRecordsPerFile", self.spec.rows_per_file
        )
        for column in self.spec.plain_columns:
            writer = writer.option(f"parquet.enable.dictionary#{column}", False)
        with reporting_violations():
            writer.parquet(
                self._data(load),
                partitionBy=self.spec.partition_column,
                compression=_COMPRESSION,
            )
        self._own_loads.add(load)
        if self.spec.partition_column is None:
            new_loads = {_UNPARTITIONED: [(load, 0)]}
        else:
            partition_dirs = files.list_names(self.spark, self._data(load))
            new_loads = {str(period): [] for period in periods}
            new_loads |= {
                name.partition("=")[2]: [(f"{load}/{name}", 0)]
                for name in partition_dirs
            }
        if laid_out:
            with reporting_violations():
                self.spec.enforce(self._read(new_loads)).count()
        return new_loads

    def _add(
        self,
        rows: DataFrame,
        delivery: DeliveryMarker | None,
        periods: Iterable[Period] = (),
        laid_out: bool = False,
    ) -> None:
        version = self._current()
        for partition, loads in self._write(rows, version, periods, laid_out).items():
            version.loads.setdefault(partition, []).extend(loads)
        for level in count():
            recent_loads = {
                partition: loads[-LOADS_PER_MERGE:]
                for partition, loads in version.loads.items()
            }
            to_compact = {
                name: loads
                for name, loads in recent_loads.items()
                if [n for _, n in loads] == [level] * LOADS_PER_MERGE
            }
            if not to_compact:
                break
            for partition, compacted_loads in self._write(
                self._read(to_compact), version
            ).items():
                version.loads[partition][-LOADS_PER_MERGE:] = [
                    (folder, level + 1) for folder, _ in compacted_loads
                ]
        self._publish(version, delivery)

    def _publish(self, version: _TableVersion, delivery: DeliveryMarker | None) -> None:
        version.number += 1
        if delivery is not None:
            version.feeds[delivery.feed] = max(
                delivery.sequence, version.feeds.get(delivery.feed, 0)
            )
        files.create_text(
            self.spark, self._version_file(version.number), json.dumps(asdict(version))
        )
        _log.info("Published version %d of %s", version.number, self.path)


class Warehouse:
    """The root directory for tables, models and stream checkpoints. Defaults to a new one in shared scratch storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or scratch_path(spark, "warehouse")

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec`` in this warehouse, whether or not it exists yet."""
        return Table(self.spark, self.folder(spec.name), spec)

    def folder(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return posixpath.join(self.path, *parts)
