"""Joins that tolerate skewed join keys.

Spark broadcasts a side that is small enough, and otherwise shuffles both sides and splits the skewed
partitions. It only applies this skew optimisation if the join does not share its partitioning with an
adjacent aggregate, as it would for a lookup that was just grouped by the join key. A null-safe comparison
partitions on derived expressions, which keeps these joins eligible for the optimisation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import all_null_safe_equal, any_null

# Maximum number of keys to broadcast. Keys are sent as 8-byte hashes, so this also bounds the broadcast size.
MAX_BROADCAST_KEYS = 2_000_000


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, and keep one copy of each key column."""
    right_keys = {key: f"_right_{key}" for key in keys}
    keys_match = all_null_safe_equal(right_keys.items())
    joined = left.join(
        right.withColumnsRenamed(right_keys),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key. Null keys never match."""
    return null_safe_join(facts, lookup.filter(~any_null(keys)), keys, how, condition)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys`` has at most ``MAX_BROADCAST_KEYS`` rows; otherwise leave the join to shuffle.

    Only the row count is checked, so ``keys`` should have just a few fixed-width columns.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def build_key_filter(
    source_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that keeps every row whose ``key`` occurs in ``source_df``, and possibly others.

    The key must be a numeric, string or date column with the same type on both sides. Its min/max range
    is pushed down to the scan for data skipping. Individual keys are compared only if there are few
    enough to broadcast.
    """
    key_col, key_hash = F.col(key), F.xxhash64(key)
    source_keys = source_df.select(key_col, key_hash.alias("_wanted")).distinct()
    num_keys, min_key, max_key = source_keys.agg(
        F.count("*"), F.min(key_col), F.max(key_col)
    ).first()

    def apply_filter(df: DataFrame) -> DataFrame:
        in_range_df = df.filter(key_col.between(min_key, max_key) | key_col.isNull())
        if num_keys > MAX_BROADCAST_KEYS:
            return in_range_df
        return in_range_df.join(
            F.broadcast(source_keys.select("_wanted")),
            key_hash == F.col("_wanted"),
            "left_semi",
        )

    return apply_filter
