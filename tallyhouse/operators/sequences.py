"""Skew-resistant run-length encoding and sliding sums over sequences that may be too long for one task.

A plain window function would sort all rows of a hot key in one task. Instead, each sequence is split into
blocks that are processed in parallel. A second window over one summary row per block then computes
each block's offset within the sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import stage

_LONG_SEQUENCE_ROWS = 100_000


@dataclass(frozen=True)
class SequenceSpec:
    """Defines one ordered sequence of rows per key. Rows with a null key or block are excluded.

    Attributes:
        keys: The columns that identify a sequence.
        order: The columns that sort its rows. They must not produce ties.
        block: A column that is non-decreasing in that order, such as the one ``with_calendar_block`` adds.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    block: str

    @property
    def block_keys(self) -> list[str]:
        return [*self.keys, self.block]

    @property
    def within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    @property
    def across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.block)


def with_calendar_block(
    df: DataFrame, spec: SequenceSpec, date_col: str, census: DataFrame
) -> DataFrame:
    """Add the block column: ``date_col`` for keys that are hot in ``census``, and its year for all other keys.

    ``census`` is any DataFrame that is cheap to scan and has similar row counts per key. It affects only how
    finely the work is partitioned. The hot keys are materialized first so Spark can broadcast them if they are few.
    """
    key_counts = census.groupBy(*spec.keys).agg(F.count("*").alias("_rows"))
    hot_keys = stage(key_counts.filter(F.col("_rows") > _LONG_SEQUENCE_ROWS))
    block = F.when(F.isnotnull("_rows"), F.col(date_col)).otherwise(
        F.trunc(date_col, "year")
    )
    return (
        lookup_join(df, hot_keys, spec.keys, "left")
        .withColumn(spec.block, block)
        .drop("_rows")
    )


def _drop_null_block_keys(df: DataFrame, spec: SequenceSpec) -> DataFrame:
    # Spark would infer this filter on only one side of the offsets join, and then compute the input twice.
    return df.filter(~any_null(spec.block_keys))


def collapse_runs(
    df: DataFrame, spec: SequenceSpec, value_col: str, time_col: str
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_col`` into one row.

    Returns the keys, the 1-based ``run`` number, the value, the ``first`` and ``last`` values of
    ``time_col``, and the run's ``length``.
    """
    value_struct = F.struct(value_col)
    is_run_start = ~value_struct.eqNullSafe(F.lag(value_struct).over(spec.within_block))
    partial_runs = (
        _drop_null_block_keys(df, spec)
        .withColumn("_opens", is_run_start.cast("long"))
        .withColumn("_piece", F.sum("_opens").over(spec.within_block))
        .groupBy(*spec.block_keys, "_piece", value_col)
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.count("*").alias("length"),
        )
    )
    block_summaries = partial_runs.groupBy(*spec.block_keys).agg(
        F.max("_piece").alias("_pieces"),
        F.struct(F.min_by(value_col, "_piece").alias(value_col)).alias("_opening"),
        F.struct(F.max_by(value_col, "_piece").alias(value_col)).alias("_closing"),
    )
    continues_run = F.col("_opening").eqNullSafe(
        F.lag("_closing").over(spec.across_blocks)
    )
    offsets = block_summaries.withColumn(
        "_new_runs", F.col("_pieces") - continues_run.cast("long")
    ).select(
        *spec.block_keys,
        (F.sum("_new_runs").over(spec.across_blocks) - F.col("_pieces")).alias(
            "_offset"
        ),
    )
    return (
        partial_runs.join(offsets, spec.block_keys)
        .groupBy(
            *spec.keys, (F.col("_offset") + F.col("_piece")).alias("run"), value_col
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
    )


def with_position(df: DataFrame, spec: SequenceSpec) -> DataFrame:
    """Add each row's 1-based ``position`` within its sequence."""
    numbered_df = _drop_null_block_keys(df, spec).withColumn(
        "position", F.row_number().over(spec.within_block)
    )
    preceding_row_count = F.sum("_rows").over(spec.across_blocks) - F.col("_rows")
    offsets = (
        numbered_df.groupBy(*spec.block_keys)
        .agg(F.max("position").alias("_rows"))
        .select(*spec.block_keys, preceding_row_count.alias("_offset"))
    )
    position = (F.col("_offset") + F.col("position")).alias("position")
    return numbered_df.join(offsets, spec.block_keys).select(*df.columns, position)


def sliding_sum(
    df: DataFrame,
    spec: SequenceSpec,
    value_col: str,
    width: int,
    chunk_size: int = 10_000,
) -> DataFrame:
    """Add each row's ``position`` and the ``sliding_sum`` of the non-null ``value_col`` over the last ``width`` rows.

    Blocks may be shorter than the window, so sums are computed in chunks of ``chunk_size`` positions.
    The trailing rows of each chunk are replicated into the next to cover windows that cross the boundary.
    """
    own_chunk, last_chunk = (
        F.floor((F.col("position") + offset) / chunk_size) for offset in (0, width - 1)
    )
    chunk_window = Window.partitionBy(*spec.keys, "_chunk").orderBy("position")
    return (
        with_position(df, spec)
        .withColumn("_chunk", F.explode(F.sequence(own_chunk, last_chunk)))
        .withColumn("_running", F.sum(value_col).over(chunk_window))
        .withColumn(
            "sliding_sum",
            F.col("_running") - F.lag("_running", width, 0).over(chunk_window),
        )
        .filter(F.col("_chunk") == own_chunk)
        .drop("_chunk", "_running")
    )
