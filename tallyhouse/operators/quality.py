"""Data quality checks. Each returns the violating keys or rows, or an empty DataFrame if the check passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.operators.joins import null_safe_join


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys, with their ``row_count`` and a ``violation`` of null_key or duplicate_key."""
    violation = F.when(any_null(keys), "null_key").when(
        F.col("row_count") > 1, "duplicate_key"
    )
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return key_counts.withColumn("violation", violation).filter(
        F.isnotnull("violation")
    )


def find_domain_violations(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``column`` is neither null nor in ``allowed_values``."""
    return df.filter(~F.col(column).isin(*allowed_values))


def find_orphan_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the non-null ``key`` values that are missing from ``lookup``, with their ``row_count`` in ``df``."""
    key_counts = (
        df.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(lookup.select(key).distinct(), key, "left_anti")


def reconcile(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the distinct values of ``columns`` found on only one side, with that side's name in ``only_in``.

    Nulls are treated as equal. Both directions are checked in a single aggregation.
    """
    combined_df = left.select(*columns, F.lit(0).alias("_side")).union(
        right.select(*columns, F.lit(1).alias("_side"))
    )
    only_in = F.when(F.max("_side") == 0, names[0]).when(F.min("_side") == 1, names[1])
    return (
        combined_df.groupBy(*columns)
        .agg(only_in.alias("only_in"))
        .filter(F.isnotnull("only_in"))
    )


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Diff two tables by key. ``change`` is insert or update (with the new values) or delete (with the old values)."""
    before_df = old_df.select(*keys, F.struct(*value_cols).alias("_old"))
    after_df = new_df.select(*keys, F.struct(*value_cols).alias("_new"))
    change_type = (
        F.when(F.isnull("_old"), "insert")
        .when(F.isnull("_new"), "delete")
        .otherwise("update")
    )
    return (
        null_safe_join(before_df, after_df, keys, "full")
        .filter(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(
            *keys,
            *(F.coalesce("_new", "_old")[name].alias(name) for name in value_cols),
            change_type.alias("change"),
        )
    )
