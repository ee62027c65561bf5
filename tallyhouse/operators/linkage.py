"""Record linkage: resolve records that have only a name to the ids in a roster.

The roster is aggregated to one row per match key and period before it is joined, so common names
do not cause a many-to-many join. A name that matches multiple ids is left unlinked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import deletion_variants, normalize_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import stage

# Match types in priority order, strongest first.
MATCH_TYPES = ("exact", "normalised", "one_edit")


def _match_candidates(
    records: DataFrame,
    roster: DataFrame,
    key: str,
    match_type: str,
    condition: Column | None = None,
) -> DataFrame:
    """Return the minimum and maximum roster id that match each record on ``key`` and period."""
    id_ranges = roster.groupBy(key, "period").agg(
        F.min("id").alias("least"),
        F.max("id").alias("greatest"),
        F.min("folded").alias("claimed"),
    )
    return lookup_join(records, id_ranges, [key, "period"], condition=condition).select(
        "name",
        "period",
        "least",
        "greatest",
        F.lit(MATCH_TYPES.index(match_type)).alias("strength"),
    )


def _fuzzy_match_candidates(records: DataFrame, roster: DataFrame) -> DataFrame:
    """Return match candidates at an edit distance of 1.

    Similar names often belong to different people, so only names absent from the other side are considered.
    """

    def get_unmatched_variants(df: DataFrame, other_df: DataFrame) -> DataFrame:
        unmatched_df = lookup_join(
            df, other_df.select("folded").distinct(), ["folded"], "left_anti"
        )
        return unmatched_df.withColumn(
            "variant", F.explode(deletion_variants(F.col("folded")))
        )

    is_one_edit = F.levenshtein("folded", "claimed") == 1
    return _match_candidates(
        get_unmatched_variants(records, roster),
        get_unmatched_variants(roster, records),
        "variant",
        "one_edit",
        is_one_edit,
    )


def link_names(records: DataFrame, roster: DataFrame) -> DataFrame:
    """Link each distinct ``name`` and ``period`` in ``records`` to an ``id`` in ``roster``, which has all three.

    Returns the name, its normalised form (``folded``), the period, the id or null, and the ``match`` type:
    one of ``MATCH_TYPES``; ``other_period`` if the name has no roster match in that period but all its
    matches in other periods agree on one id; ``ambiguous``; or ``unmatched``.
    """
    records, roster = (
        stage(
            df.dropna().distinct().withColumn("folded", normalize_name(F.col("name")))
        )
        for df in (
            records.select("name", "period"),
            roster.select("name", "period", "id"),
        )
    )
    candidates = (
        _match_candidates(records, roster, "name", "exact")
        .union(_match_candidates(records, roster, "folded", "normalised"))
        .union(_fuzzy_match_candidates(records, roster))
    )
    best_rank = F.min("strength").over(Window.partitionBy("name", "period"))
    best_candidates = (
        candidates.withColumn("_strongest", best_rank)
        .filter(F.col("strength") == F.col("_strongest"))
        .groupBy("name", "period", "strength")
        .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    )
    record_candidates = stage(records.join(best_candidates, ["name", "period"], "left"))
    cross_period_ids = record_candidates.groupBy("folded").agg(
        F.min("least").alias("any_id"), F.max("greatest").alias("other_id")
    )

    is_direct = F.col("least") == F.col("greatest")
    is_inferred = F.col("any_id") == F.col("other_id")
    match_type = (
        F.when(is_direct, F.lit(list(MATCH_TYPES))[F.col("strength")])
        .when(is_inferred, "other_period")
        .when(F.coalesce("least", "any_id").isNotNull(), "ambiguous")
        .otherwise("unmatched")
    )
    linked_id = F.when(is_direct, F.col("least")).when(is_inferred, F.col("any_id"))
    return lookup_join(record_candidates, cross_period_ids, ["folded"], "left").select(
        "name", "folded", "period", linked_id.alias("id"), match_type.alias("match")
    )
