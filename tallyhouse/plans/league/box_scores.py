"""Duplicate detection, deduplication and upserts for box score rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.nulls import desc_nulls_last_order
from tallyhouse.operators.dedup import deduplicate, find_duplicates, get_rows_to_upsert
from tallyhouse.sources.raw import GAME_DETAILS
from tallyhouse.sources.specs import TableSpec
from tallyhouse.sources.tables import Warehouse

LINE_KEY = ("game_id", "team_id", "player_id")
# Keep the most recently loaded row. The other columns are tie-breakers, so task retries are deterministic.
LINE_PRECEDENCE = ("loaded_at", "pts", "player_name", "team_city", "remark")
DELIVERY_CUTOFF = date(2020, 1, 1)

# Assign ranges of 65,536 game ids round-robin to 1,021 buckets, so a batch of recent games touches only one or two.
GAME_BUCKET_EXPR = "pmod(zeroifnull(game_id) div 65536, 1021)"

BOX_SCORES = TableSpec(
    "box_scores",
    GAME_DETAILS.schema,
    key=LINE_KEY,
    bucket=GAME_BUCKET_EXPR,
    nullable_key=True,
)


def split_by_load_date(
    box_scores: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those loaded before ``cutoff`` and the rest, including those with a null ``loaded_at``."""
    is_before_cutoff = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    return box_scores.filter(is_before_cutoff), box_scores.filter(
        ~is_before_cutoff | F.isnull("loaded_at")
    )


def upsert_box_scores(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a batch into ``box_scores``. The operation is idempotent and independent of batch order.

    Only the game id ranges in the batch are read, and only new keys and corrections are written.
    """
    table = warehouse.table(BOX_SCORES)
    table.upsert(
        get_rows_to_upsert(
            table.read_for(batch, "game_id"), batch, LINE_KEY, LINE_PRECEDENCE
        )
    )


def game_details_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the (game, team, player) keys that occur in more than one box score row."""
    return find_duplicates(GAME_DETAILS.read(spark, source_dir), LINE_KEY)


def game_details_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most recently loaded box score row for each game, team and player."""
    return deduplicate(
        GAME_DETAILS.read(spark, source_dir),
        LINE_KEY,
        desc_nulls_last_order(*LINE_PRECEDENCE),
    )


def game_details_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DELIVERY_CUTOFF,
) -> DataFrame:
    """Upsert the rows loaded before ``cutoff``, then the remaining rows, and return the stored table."""
    warehouse = Warehouse(spark, warehouse_dir)
    for batch in split_by_load_date(GAME_DETAILS.read(spark, source_dir), cutoff):
        upsert_box_scores(warehouse, batch)
    return warehouse.table(BOX_SCORES).read()
