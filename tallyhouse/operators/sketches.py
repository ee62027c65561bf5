"""Approximate aggregations using sketches whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.periods import period_range
from tallyhouse.operators.spine import latest_period

# 2**14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
_LOG2_REGISTERS = 14
_COUNTER_BUCKETS = 4096


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _LOG2_REGISTERS
    )


def rolling_distinct(
    sketches: DataFrame, keys: Sequence[str], date_col: str, windows: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over each ``{column: days}`` trailing window from one ``sketch`` per key and day.

    Each key is reported from its first date through the latest date in the input. Rows with a null key
    only extend that date range.
    """
    valid_df = sketches.filter(~any_null(keys)).withColumn(
        "_through", latest_period(sketches, date_col)
    )
    last_window_end = F.least("_through", F.col(date_col) + (max(windows.values()) - 1))
    exploded_df = valid_df.select(
        *keys,
        "sketch",
        F.posexplode(period_range(F.col(date_col), last_window_end)).alias(
            "_age", date_col
        ),
    )
    date_spine = (
        valid_df.groupBy(*keys)
        .agg(period_range(F.min(date_col), F.max("_through")).alias("_days"))
        .select(*keys, F.explode("_days").alias(date_col))
    )
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("_age") < days, F.col("sketch")))
        ).alias(name)
        for name, days in windows.items()
    )
    return (
        exploded_df.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*keys, date_col)
        .agg(*estimates)
    )


def estimate_top_group_overlap(
    df: DataFrame, group_col: str, member_col: str, top: int
) -> DataFrame:
    """Estimate the union (``combined``) and intersection (``shared``) sizes for each pair ``a < b`` of top groups.

    The ``top`` groups are chosen by row count, with ties broken by ascending group name. Only ``top`` names
    are broadcast and only ``top`` sketches are compared.
    """
    valid_df = df.select(group_col, member_col).filter(
        ~any_null([group_col, member_col])
    )
    top_groups = (
        valid_df.groupBy(group_col)
        .count()
        .orderBy(F.desc("count"), group_col)
        .limit(top)
        .select(group_col)
    )
    pairs = (
        valid_df.join(F.broadcast(top_groups), group_col)
        .groupBy(F.col(group_col).alias("name"))
        .agg(distinct_sketch(F.col(member_col)).alias("sketch"))
        .agg(F.sort_array(F.collect_list(F.struct("name", "sketch"))).alias("all"))
        .select("all", F.posexplode("all").alias("position", "a"))
        .select("a", F.explode(F.slice("all", F.col("position") + 2, top)).alias("b"))
    )
    union_size = F.hll_sketch_estimate(F.hll_union("a.sketch", "b.sketch"))
    intersection_size = F.greatest(
        F.hll_sketch_estimate("a.sketch")
        + F.hll_sketch_estimate("b.sketch")
        - union_size,
        F.lit(0),
    )
    return pairs.select("a.name", "b.name", union_size, intersection_size).toDF(
        "a", "b", "combined", "shared"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return the ``column``, ``value`` and ``count`` of each non-null value in at least ``min_fraction`` of the rows.

    The first pass counts rows per hash bucket. A frequent value must be in a frequent bucket, and a column
    has at most ``1 / min_fraction`` of those. The second pass counts the values in those buckets exactly,
    which avoids shuffling the long tail of rare values.
    """
    buckets = [
        F.when(F.isnotnull(name), F.pmod(F.hash(name), F.lit(_COUNTER_BUCKETS)))
        for name in columns
    ]
    is_frequent = F.col("count") / max(df.count(), 1) >= min_fraction
    bucket_groups = df.select(
        F.posexplode(F.array(*buckets)).alias("position", "bucket")
    ).groupBy("position", "bucket")
    frequent_buckets = (
        bucket_groups.count().filter(is_frequent & F.isnotnull("bucket")).collect()
    )

    def build_candidate_column(position: int, name: str) -> Column:
        candidate_buckets = [
            row.bucket for row in frequent_buckets if row.position == position
        ]
        return F.when(
            buckets[position].isin(candidate_buckets), F.col(name).cast("string")
        ).alias(name)

    return (
        df.select(
            *(
                build_candidate_column(position, name)
                for position, name in enumerate(columns)
            )
        )
        .unpivot([], list(columns), "column", "value")
        .filter(F.isnotnull("value"))
        .groupBy("column", "value")
        .count()
        .filter(is_frequent)
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's ``row_count``, ``null_count`` and approximate ``distinct_values`` in a single scan."""
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.hll_sketch_estimate(distinct_sketch(F.col(name))).alias(
                "distinct_values"
            ),
        )
        for name in columns
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
