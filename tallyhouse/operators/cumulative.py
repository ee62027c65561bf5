"""Cumulative snapshots: one row per entity and period, with the entity's tier and all of its items to date.

The item array is the only column that grows with an entity's facts. Queries that do not select it
never build it, because Spark prunes the aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import any_null
from tallyhouse.functions.periods import Period, period_range
from tallyhouse.functions.scores import (
    Tiers,
    classify_tier,
    exact_score_sums,
    with_decimal_parts,
    with_rounded_mean,
)
from tallyhouse.operators.spine import forward_fill, latest_period, with_span_end
from tallyhouse.operators.tiles import (
    TILE_COLUMN,
    TILE_FIRST,
    TILE_LAST,
    PartitionPlan,
    Tiling,
    plan_tiles,
    tile_columns,
)


@dataclass(frozen=True)
class CumulativeSpec:
    """Configuration for aggregating facts into cumulative snapshots.

    Attributes:
        keys: The fact columns that identify an entity.
        period: The fact column that holds the year or day.
        attributes: Descriptive fact columns; a snapshot holds the latest non-null value.
        item_fields: The fact columns that make up one item.
        item_order: The item fields used to sort a period's items, descending with nulls first.
        score: The fact column whose mean in the latest scored period determines the tier.
        tiers: The tier labels for that mean.
        items, tier, active, snapshot_period: The names of the derived snapshot columns.
        newest_first: Whether a snapshot lists the items of later periods before those of earlier ones.
    """

    keys: tuple[str, ...]
    period: str
    attributes: tuple[str, ...]
    item_fields: tuple[str, ...]
    item_order: tuple[str, ...]
    score: str
    tiers: Tiers
    items: str = "items"
    tier: str = "tier"
    active: str = "is_active"
    snapshot_period: str = "snapshot_period"
    newest_first: bool = True

    @property
    def columns(self) -> list[str]:
        return [
            *self.keys,
            *self.attributes,
            self.items,
            self.tier,
            self.active,
            self.snapshot_period,
        ]

    @property
    def carried(self) -> tuple[str, ...]:
        """The columns that are forward-filled through periods with no value."""
        return (*self.attributes, self.tier)


def _collect_ordered_items(spec: CumulativeSpec) -> Column:
    """Collect a group's items into a sorted array. Structs sort nulls lowest, so a null flag precedes each sort field."""
    sort_fields = [
        expr
        for name in spec.item_order
        for expr in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    other_fields = [name for name in spec.item_fields if name not in spec.item_order]
    sorted_items = F.sort_array(
        F.collect_list(F.struct(*sort_fields, *other_fields)), asc=False
    )
    return F.transform(
        sorted_items,
        lambda item: F.struct(*(item[name].alias(name) for name in spec.item_fields)),
    )


def period_rollup(facts_df: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Aggregate facts to one row per entity and active period, with attributes, items, ``mean_score`` and tier.

    Facts with a null key or period are dropped. Conflicting attributes resolve to the maximum value. Facts
    already assigned to tiles are aggregated within each tile.
    """
    grain = [*spec.keys, spec.period]
    tile_keys = [TILE_COLUMN, TILE_FIRST, TILE_LAST] if tile_columns(facts_df) else []
    totals_df = (
        with_decimal_parts(facts_df.filter(~any_null(grain)), spec.score, "_printed")
        .groupBy(*grain, *tile_keys)
        .agg(
            *(F.max(name).alias(name) for name in spec.attributes),
            _collect_ordered_items(spec).alias(spec.items),
            exact_score_sums("_printed").alias("_totals"),
        )
    )
    means_df = with_rounded_mean(totals_df, "_totals", "mean_score")
    return means_df.withColumn(
        spec.tier, classify_tier(F.col("mean_score"), spec.tiers)
    )


def _merge_aggregates(spec: CumulativeSpec) -> list[Column]:
    """Return the aggregate expressions that merge an entity's per-period rows into one row for the latest period."""
    sorted_periods = F.sort_array(
        F.collect_list(F.struct(spec.period, spec.items)), asc=not spec.newest_first
    )
    return [
        F.flatten(sorted_periods[spec.items]).alias(spec.items),
        F.max(spec.period).alias(spec.period),
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.col(spec.period))).alias(name)
            for name in spec.carried
        ),
    ]


def _running_state(rollups_df: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Compute the cumulative state for active periods only, separately per tile if the rows are tiled."""
    entity_window = Window.partitionBy(*tile_columns(rollups_df), *spec.keys).orderBy(
        spec.period
    )
    running_window = entity_window.rowsBetween(Window.unboundedPreceding, 0)
    period_items = F.collect_list(spec.items).over(running_window)
    return rollups_df.withColumns(
        {
            spec.items: F.flatten(
                F.reverse(period_items) if spec.newest_first else period_items
            ),
            **{
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in spec.carried
            },
        }
    )


def _to_snapshots(dense_df: DataFrame, spec: CumulativeSpec) -> DataFrame:
    is_active = F.col(spec.period) == F.col(spec.snapshot_period)
    return dense_df.withColumn(spec.active, is_active).select(
        *spec.columns, *tile_columns(dense_df)
    )


def cumulate_backfill(
    facts_df: DataFrame, spec: CumulativeSpec, through: Period | Column | None = None
) -> DataFrame:
    """Backfill every snapshot from each entity's first period up to ``through``.

    By default the snapshots end one period after the latest fact, when all entities are inactive.
    """
    if through is None:
        through = latest_period(facts_df, spec.period) + 1
    running_df = _running_state(period_rollup(facts_df, spec), spec)
    return _to_snapshots(
        forward_fill(running_df, spec.keys, spec.period, through, spec.snapshot_period),
        spec,
    )


def plan_cumulative_tiles(
    facts_df: DataFrame, spec: CumulativeSpec, last_period: Column
) -> Tiling:
    """Plan tiles up to the maximum ``last_period``, sized by the estimated item bytes in their snapshots."""
    # In memory, an item takes one 8-byte word per field, two words of overhead, and its word-aligned strings.
    var_length_fields = [
        name
        for name, dtype in facts_df.select(*spec.item_fields).dtypes
        if dtype in ("string", "binary")
    ]
    item_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) + 4 for name in var_length_fields),
        8 * (len(spec.item_fields) + 2),
    )
    return plan_tiles(
        facts_df,
        spec.keys,
        F.col(spec.period),
        last_period,
        cumulative=True,
        list_bytes=item_bytes,
    )


def tiled_cumulate_backfill(
    facts_df: DataFrame, spec: CumulativeSpec, tiling: Tiling
) -> DataFrame:
    """Compute ``cumulate_backfill`` up to the end of ``tiling``, partitioned into tiles for writing.

    Each period's items are replicated to every tile from that period on and concatenated only there, so
    cumulative arrays are never shuffled. A tile merges all periods up to its first into one row, so it
    builds only the arrays it writes. With a single block, no rollup is shared between a bucket's tiles,
    so the raw facts are assigned to tiles directly and shuffled only once.
    """
    if tiling.blocks == 1:
        tiled_df = period_rollup(
            tiling.cut(facts_df, F.col(spec.period), tiling.last), spec
        )
    else:
        tiled_df = tiling.cut(
            period_rollup(facts_df, spec), F.col(spec.period), tiling.last
        )
    merged_df = tiled_df.groupBy(TILE_COLUMN, *spec.keys, TILE_FIRST, TILE_LAST).agg(
        *_merge_aggregates(spec)
    )
    spans_df = with_span_end(
        _running_state(merged_df, spec),
        [TILE_COLUMN, *spec.keys],
        spec.period,
        F.col(TILE_LAST),
    )
    periods = F.explode(period_range(F.col(TILE_FIRST), F.col("span_end")))
    return _to_snapshots(spans_df.withColumn(spec.snapshot_period, periods), spec)


def cumulate_spans(
    facts_df: DataFrame, spec: CumulativeSpec, through: Period | Column
) -> DataFrame:
    """Return the snapshots up to ``through``, without items, as spans from ``first`` to ``last``.

    Each active period is one span, and the inactive gap after it is another, regardless of its length.
    """
    period = F.col(spec.period)

    def make_span(is_active: bool, first: Column, last: Column) -> Column:
        return F.struct(
            F.lit(is_active).alias(spec.active),
            first.alias("first"),
            last.alias("last"),
        )

    spans = F.array(
        make_span(True, period, period), make_span(False, period + 1, F.col("span_end"))
    )
    return (
        with_span_end(
            _running_state(period_rollup(facts_df, spec), spec),
            spec.keys,
            spec.period,
            through,
        )
        .select(*spec.keys, *spec.carried, "span_end", F.inline(spans))
        .filter(F.col("first") <= F.col("span_end"))
        .drop("span_end")
    )


def _merge_periods(
    rollups_df: DataFrame, spec: CumulativeSpec, period: Period
) -> DataFrame:
    """Merge each entity's rows, at most one per period up to ``period``, into the snapshot for ``period``."""
    merged_df = rollups_df.groupBy(*spec.keys).agg(*_merge_aggregates(spec))
    return _to_snapshots(
        merged_df.withColumn(spec.snapshot_period, F.lit(period)), spec
    )


def cumulate_as_of(
    facts_df: DataFrame,
    spec: CumulativeSpec,
    period: Period,
    plan: PartitionPlan | None = None,
) -> DataFrame:
    """Compute the snapshot for one period directly from the facts, without building earlier snapshots.

    Items are shuffled twice: for the period rollup and then by entity. With a partition ``plan`` they are shuffled
    only by entity, except for skewed entities, whose period rollups are still spread across many tasks.
    """
    facts_df = facts_df.filter((F.col(spec.period) <= period) & ~any_null(spec.keys))
    if plan is None:
        return _merge_periods(
            period_rollup(facts_df, spec).repartition(*spec.keys), spec, period
        )
    non_skewed_df = period_rollup(
        facts_df.filter(~plan.is_heavy).repartition(plan.tasks, *spec.keys), spec
    )
    skewed_df = period_rollup(facts_df.filter(plan.is_heavy), spec).repartition(
        plan.tasks, *spec.keys
    )
    # Both sides are co-partitioned, so their union is aggregated without another shuffle.
    return _merge_periods(non_skewed_df.union(skewed_df), spec, period)


def cumulate_step(
    previous_df: DataFrame, facts_df: DataFrame, spec: CumulativeSpec, period: Period
) -> DataFrame:
    """Incrementally compute the snapshot for ``period`` from the previous snapshot and that period's facts."""
    common_columns = [*spec.keys, spec.items, *spec.carried]
    history_df = previous_df.select(
        *common_columns, F.col(spec.snapshot_period).alias(spec.period)
    )
    current_df = period_rollup(
        facts_df.filter(F.col(spec.period) == period), spec
    ).select(*common_columns, spec.period)
    return _merge_periods(
        history_df.unionByName(current_df).repartition(*spec.keys), spec, period
    )
