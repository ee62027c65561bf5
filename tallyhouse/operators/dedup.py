"""Duplicate detection and deduplication by key. Null key values are treated as equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import desc_nulls_last_order
from tallyhouse.operators.joins import null_safe_join


def find_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``count_dups``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("count_dups"))
        .filter(F.col("count_dups") > 1)
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Keep one complete row per key: the first by ``order_by``, or an arbitrary row if no order is given.

    Spark keeps only the top row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def get_rows_to_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return the source rows that a latest-wins merge must write: new keys and rows that supersede the target row.

    The row with the highest ``precedence`` values wins, with nulls ranked lowest. ``replaces`` holds
    the target row's precedence columns, or null for a new key.
    """
    version = F.struct(*precedence)
    latest_df = deduplicate(source_df, keys, desc_nulls_last_order(*precedence))
    return null_safe_join(
        latest_df, target_df.select(*keys, version.alias("replaces")), keys, "left"
    ).filter(F.col("replaces").isNull() | (version > F.col("replaces")))
