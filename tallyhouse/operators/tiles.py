"""Partition planning for backfills, applied before spans are exploded into rows.

A backfill explodes each span into one row per period, and is stored by period. Shuffling the output
would move many times the input size. Leaving it partitioned by entity would make every task write a
small file for every period, and put all periods of a hot key in one task. The spans are therefore
shuffled instead, by *tile*: a block of consecutive periods for one hash bucket of entities.

Each task sorts its tile to validate the key and write it. Tiles are therefore sized by the bytes of their
snapshots, so that more input produces more tiles rather than larger ones that spill.

When a snapshot contains all of an entity's facts, one entity can be larger than the rest of its bucket.
Such a hot key, or *heavy* entity, gets dedicated, narrower tiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.periods import periods_between

# A row's tile is determined by its entity and period, so rows with the same key are always co-located.
TILE_COLUMN = "_tile"
# The bounds of a span, clipped to its tile.
TILE_FIRST = "_tile_first"
TILE_LAST = "_tile_last"

_MAX_BLOCK_PERIODS = 8
# Cumulative snapshots shuffle each fact once per later block, so their blocks are wider.
_MAX_CUMULATIVE_BLOCK_PERIODS = 64
# The memory budget per tile, and the estimated size of a row excluding its array columns.
_MAX_TILE_BYTES, _ROW_BYTES = 320 * 2**20, 128
# Each bucket produces one file per period. Buckets shrink towards the lower bound only to use idle cores.
_MIN_BUCKET_ENTITIES = 25_000
_MAX_BUCKET_ENTITIES = 2_000_000
# A heavy entity has at least _MIN_HEAVY_ROWS rows, and at least as many as an average bucket or
# 1 / _HEAVY_ONE_IN of all rows. Only the 64 most frequent entities are considered.
_MIN_HEAVY_ROWS, _HEAVY_ONE_IN = 50_000, 64
_HEAVY_BLOCK_PERIODS = 2
# Input rows per task for a single snapshot. Partitions shrink towards the lower bound only to use idle cores.
_MIN_SHARE_ROWS, _MAX_SHARE_ROWS = 10_000, 250_000


@dataclass(frozen=True)
class Tiling:
    """A grid of ``blocks`` of ``width`` periods, counted back from ``last``, by hash ``buckets`` of ``keys``.

    ``heavy`` lists the key hashes of the heavy entities, which get dedicated tiles instead of a bucket.
    """

    keys: tuple[str, ...]
    last: Column
    width: int
    blocks: int
    buckets: int
    heavy: tuple[int, ...] = ()

    def cut(self, spans: DataFrame, first: Column, last: Column) -> DataFrame:
        """Split spans at tile boundaries and repartition by tile. The latest, largest tiles are scheduled first."""
        block = F.col("_block")
        num_shared_tiles = self.blocks * self.buckets
        num_heavy_tiles = len(self.heavy) * ceil(
            self.blocks * self.width / _HEAVY_BLOCK_PERIODS
        )
        width, tile_id = self.width, block * self.buckets + F.pmod(
            F.hash(*self.keys), F.lit(self.buckets)
        )
        if self.heavy:
            heavy_rank = F.array_position(
                F.lit(list(self.heavy)), F.xxhash64(*self.keys)
            ).cast("int")
            width = F.when(heavy_rank > 0, _HEAVY_BLOCK_PERIODS).otherwise(width)
            tile_id = F.when(
                heavy_rank > 0,
                num_shared_tiles + block * len(self.heavy) + heavy_rank - 1,
            ).otherwise(tile_id)
        newest_block, oldest_block = (
            F.floor(periods_between(bound, self.last) / width).cast("int")
            for bound in (last, first)
        )
        block_end = self.last - block * width
        tile_exprs = {
            TILE_COLUMN: tile_id,
            TILE_FIRST: F.greatest(first, block_end - (width - 1)),
            TILE_LAST: F.least(last, block_end),
        }
        return (
            spans.withColumn(
                "_block",
                F.explode(
                    F.when(first <= last, F.sequence(newest_block, oldest_block))
                ),
            )
            .withColumns(tile_exprs)
            .drop("_block")
            .repartitionById(num_shared_tiles + num_heavy_tiles, TILE_COLUMN)
        )


def plan_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    first: Column,
    last: Column,
    cumulative: bool = False,
    list_bytes: Column | int = 0,
) -> Tiling:
    """Size the tiles for the entities in ``rows``, from the earliest ``first`` to the latest ``last``, in one scan.

    ``list_bytes`` is the size a row adds to each of its entity's snapshots from ``first`` onward. For ``cumulative``
    snapshots, which contain all of an entity's rows, the same scan also detects heavy entities.
    """
    top_keys_agg = (
        F.call_function("approx_top_k", F.xxhash64(*keys), F.lit(_HEAVY_ONE_IN))
        if cumulative
        else F.array()
    )
    start = (
        F.unix_date(first)
        if rows.select(first).schema[0].dataType == DateType()
        else first
    )
    weight = F.when(first.isNotNull(), list_bytes).cast("double")
    stats_df = rows.agg(
        F.count("*"),
        top_keys_agg,
        F.approx_count_distinct(F.xxhash64(*keys)),
        F.zeroifnull(F.sum(weight)),
        F.zeroifnull(F.try_divide(F.sum(weight * start), F.sum(weight)) - F.min(start)),
        periods_between(F.min(first), F.max(last)) + 1,
        F.max(last),
    )
    (
        num_rows,
        top_keys,
        num_entities,
        total_list_bytes,
        mean_start_offset,
        num_periods,
        last_period,
    ) = stats_df.first()
    num_periods = max(num_periods or 0, 1)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    max_width = min(
        num_periods, _MAX_CUMULATIVE_BLOCK_PERIODS if cumulative else _MAX_BLOCK_PERIODS
    )
    max_block_bytes = num_entities * _ROW_BYTES * max_width + total_list_bytes * min(
        max_width, num_periods - mean_start_offset
    )
    buckets_for_parallelism = min(
        ceil(2 * num_cores / ceil(num_periods / max_width)),
        num_entities // _MIN_BUCKET_ENTITIES,
    )
    num_buckets = max(
        ceil(num_entities / _MAX_BUCKET_ENTITIES),
        ceil(max_block_bytes / _MAX_TILE_BYTES),
        buckets_for_parallelism,
        1,
    )
    width = min(ceil(num_periods * num_buckets / num_cores), max_width)
    heavy_threshold = max(_MIN_HEAVY_ROWS, num_rows / max(_HEAVY_ONE_IN, num_buckets))
    heavy_hashes = tuple(
        key_hash for key_hash, count in top_keys if count >= heavy_threshold
    )
    last_period = F.lit(last_period).cast(stats_df.schema[-1].dataType)
    return Tiling(
        tuple(keys),
        last_period,
        width,
        ceil(num_periods / width),
        num_buckets,
        heavy_hashes,
    )


@dataclass(frozen=True)
class PartitionPlan:
    """The number of ``tasks`` to use when partitioning by entity, and an ``is_heavy`` predicate for hot keys."""

    tasks: int
    is_heavy: Column


def plan_partitions(rows: DataFrame, keys: Sequence[str]) -> PartitionPlan:
    """Plan the partitioning of ``rows`` for a single snapshot, which needs no tiling. Only the key columns are scanned."""
    key_hash = F.xxhash64(*keys)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    top_keys_agg = F.call_function("approx_top_k", key_hash, F.lit(_HEAVY_ONE_IN))
    num_rows, top_keys = (
        rows.filter(~any_null(keys)).agg(F.count("*"), top_keys_agg).first()
    )
    num_tasks = max(
        ceil(num_rows / _MAX_SHARE_ROWS),
        min(2 * num_cores, num_rows // _MIN_SHARE_ROWS),
        1,
    )
    return PartitionPlan(
        num_tasks,
        key_hash.isin(
            [hash_value for hash_value, count in top_keys if count >= _MIN_HEAVY_ROWS]
        ),
    )


def tile_columns(rows: DataFrame) -> list[str]:
    """Return ``[TILE_COLUMN]`` if present, else ``[]``. This column lets a table validate its key without a shuffle."""
    return [TILE_COLUMN] if TILE_COLUMN in rows.columns else []
