"""Multi-grain aggregations computed in a single scan, and rankings of the results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import null_safe_join

LEVEL_COLUMN = "aggregation_level"
# Placeholder for a dimension that is null or not part of a row's grain.
OVERALL_LABEL = "(Overall)"

Grains = Mapping[str, Sequence[str]]


def get_dimensions(grains: Grains) -> list[str]:
    """Return the distinct grouping columns of all grains, in order of first appearance."""
    return list(
        dict.fromkeys(column for columns in grains.values() for column in columns)
    )


def multi_grain_rollup(
    df: DataFrame, grains: Grains, measures: Sequence[Column]
) -> DataFrame:
    """Aggregate ``measures`` at each ``{name: columns}`` grain using grouping sets.

    ``aggregation_level`` holds the name of each row's grain. Dimensions outside that grain are null.
    """
    dimensions = get_dimensions(grains)
    level_cases = []
    for name, columns in grains.items():
        grouping_id = sum(
            1 << bit
            for bit, dimension in enumerate(reversed(dimensions))
            if dimension not in columns
        )
        level_cases.append(F.when(F.grouping_id() == grouping_id, name))
    grouping_sets = [list(columns) for columns in grains.values()]
    return df.groupingSets(grouping_sets, *dimensions).agg(
        *measures, F.coalesce(*level_cases).alias(LEVEL_COLUMN)
    )


def label_dimensions(
    rollup: DataFrame, grains: Grains, null_label: str = OVERALL_LABEL
) -> DataFrame:
    """Cast the dimension columns to strings and replace nulls with ``null_label``."""
    return rollup.withColumns(
        {
            column: F.coalesce(F.col(column).cast("string"), F.lit(null_label))
            for column in get_dimensions(grains)
        }
    )


def add_to_totals(
    totals: DataFrame,
    increments: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return updated totals for only the groups in ``increments``, which must have one row per group."""
    stored_df = totals.select(*keys, F.struct(*measures).alias("_stored"))
    sums = (
        (F.col(name) + F.zeroifnull(f"_stored.{name}")).alias(name) for name in measures
    )
    return null_safe_join(increments, stored_df, keys, "left").select(*keys, *sums)


def leaderboard(
    rollup: DataFrame,
    level: str,
    metric: str,
    columns: Sequence[str],
    top_n: int | None = None,
) -> DataFrame:
    """Return the rows of one grain sorted by ``metric`` descending, optionally limited to ``top_n`` rows."""
    ranked_df = (
        rollup.filter(F.col(LEVEL_COLUMN) == level)
        .orderBy(F.desc_nulls_first(metric))
        .select(*columns)
    )
    return ranked_df if top_n is None else ranked_df.limit(top_n)
