"""Tests that tiling controls how backfill rows are partitioned across tasks without changing the result."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import tiles
from tallyhouse.operators.cumulative import tiled_cumulate_backfill
from tallyhouse.operators.datelists import DateListSpec, tiled_datelist_backfill
from tallyhouse.operators.spine import forward_fill
from tallyhouse.operators.tiles import TILE_COLUMN, Tiling, plan_tiles
from tallyhouse.plans.films.actors import (
    ACTORS,
    FILMOGRAPHY_SPEC,
    actors_cumulative_backfill,
    build_tiled_actor_snapshots,
)
from tallyhouse.plans.films.sql import ACTORS_CUMULATIVE_BACKFILL
from tallyhouse.sources.raw import ACTOR_FILMS
from tallyhouse.sources.specs import ConstraintViolation, TableSpec
from tests.support import assert_rows_equal, make_df, query, collect_shuffle_stats

VISITS = [
    ("a", 0),
    ("a", 1),
    ("a", 9),
    ("b", 4),
    ("b", 15),
    ("", 11),
    (None, 3),
    ("late", 12),
]
LAST = 11
STAYS_SPEC = TableSpec(
    "stays", "id bigint, year int", key=("id", "year"), period="year"
)


def as_day(number):
    return date(2024, 2, 25) + timedelta(number)


@pytest.mark.parametrize(("kind", "as_period"), [("int", int), ("date", as_day)])
@pytest.mark.parametrize(("width", "blocks", "buckets"), [(1, 12, 1), (5, 3, 2)])
def test_forward_fill_is_independent_of_tiling(
    spark, kind, as_period, width, blocks, buckets
):
    visits = make_df(
        spark,
        f"name string, period {kind}",
        [(name, as_period(offset)) for name, offset in VISITS],
    )
    tiling = Tiling(("name",), F.lit(as_period(LAST)), width, blocks, buckets)
    filled_df = forward_fill(visits, ["name"], "period", as_period(LAST), "now", tiling)
    latest_visits = {
        (name, as_of): offset
        for name, offset in VISITS
        for as_of in range(offset, LAST + 1)
    }
    assert_rows_equal(
        filled_df.drop(TILE_COLUMN),
        [
            (name, as_period(offset), as_period(as_of))
            for (name, as_of), offset in latest_visits.items()
        ],
    )


def stays(spark, entities, years, copies=1):
    """Build a tiled DataFrame with ``copies`` rows per entity for each year from 1 through ``years``."""
    entities_df = spark.range(entities * copies).select(
        (F.col("id") % entities).alias("id")
    )
    first_year, last_year = F.lit(1), F.lit(years)
    tiled_df = plan_tiles(entities_df, ["id"], first_year, last_year).cut(
        entities_df, first_year, last_year
    )
    return tiled_df.withColumn(
        "year", F.explode(F.sequence(tiles.TILE_FIRST, tiles.TILE_LAST))
    )


@pytest.mark.parametrize(("entities", "files_per_period"), [(50, 1), (250, 3)])
def test_each_period_has_one_file_per_bucket(
    spark, warehouse, monkeypatch, entities, files_per_period
):
    monkeypatch.setattr(tiles, "_MAX_BUCKET_ENTITIES", 100)
    table = warehouse.table(STAYS_SPEC)
    table.replace(stays(spark, entities, years=10))
    assert table.read().count() == entities * 10
    assert set(
        Counter(Path(file).parent for file in table.read().inputFiles()).values()
    ) == {files_per_period}


def test_single_entity_periods_are_distributed_across_partitions(spark):
    partition_counts = (
        stays(spark, entities=1, years=200).groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts.agg(F.max("count"), F.sum("count")).first() == (8, 200)


def test_skewed_entity_gets_dedicated_narrow_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_MIN_HEAVY_ROWS", 10)
    facts = spark.range(900).select(F.least("id", F.lit(600)).alias("id"))
    first_year = F.lit(1)
    last_year = F.lit(21)
    tiled_df = plan_tiles(facts, ["id"], first_year, last_year, cumulative=True).cut(
        facts.distinct(), first_year, last_year
    )
    year_count = F.sum(F.col(tiles.TILE_LAST) - F.col(tiles.TILE_FIRST) + 1)
    partition_stats = tiled_df.groupBy(F.spark_partition_id()).agg(
        F.max("id").alias("greatest"), year_count.alias("years")
    )
    assert_rows_equal(
        partition_stats.filter("greatest = 600").select("years"), [(1,)] + [(2,)] * 10
    )


def test_skew_handling_does_not_change_actor_snapshots(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(tiles, "_MIN_HEAVY_ROWS", 1)
    monkeypatch.setattr(tiles, "_HEAVY_ONE_IN", 12)
    credits = ACTOR_FILMS.read(spark, odd_dir)
    assert plan_tiles(
        credits, ["actorid"], F.col("year"), F.col("year"), cumulative=True
    ).heavy
    assert_rows_equal(
        actors_cumulative_backfill(spark, odd_dir),
        query(odd_dir, ACTORS_CUMULATIVE_BACKFILL),
    )


def test_tiled_write_rejects_duplicate_keys(spark, warehouse):
    with pytest.raises(ConstraintViolation, match="repeated key"):
        warehouse.table(STAYS_SPEC).replace(
            stays(spark, entities=3, years=10, copies=2)
        )


@pytest.mark.parametrize("actors", [10_000, 30_000])
def test_tile_size_stays_bounded_as_input_grows(spark, actors):
    title_bytes = 20_000
    credits = spark.range(actors).selectExpr(
        "string(id) AS actorid",
        "'' AS actor",
        "int(1970 + id % 50) AS year",
        "'' AS filmid",
        f"repeat('x', {title_bytes}) AS film",
        "1 AS votes",
        "float(7) AS rating",
    )
    (max_tile_rows,) = (
        build_tiled_actor_snapshots(credits)
        .groupBy(TILE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert 200e6 < max_tile_rows * title_bytes < 450e6


@pytest.mark.parametrize("heavy_actors", [0, 1])
def test_single_block_produces_same_snapshots_with_one_shuffle(
    spark, odd_dir, heavy_actors
):
    credits = ACTOR_FILMS.read(spark, odd_dir)
    first_year, last_year = credits.agg(F.min("year"), F.max("year") + 1).first()
    credit_counts = (
        credits.dropna(subset="actorid")
        .groupBy(F.xxhash64("actorid"))
        .count()
        .orderBy(F.desc("count"))
    )
    skewed_hashes = tuple(
        actor_hash for actor_hash, _ in credit_counts.take(heavy_actors)
    )
    tiling = Tiling(
        ("actorid",),
        F.lit(last_year),
        last_year - first_year + 1,
        blocks=1,
        buckets=3,
        heavy=skewed_hashes,
    )
    snapshots = ACTORS.enforce(
        tiled_cumulate_backfill(credits, FILMOGRAPHY_SPEC, tiling)
    )
    assert_rows_equal(snapshots, query(odd_dir, ACTORS_CUMULATIVE_BACKFILL))
    assert len(collect_shuffle_stats(snapshots)) == 1


def test_film_arrays_use_zstd_compression(spark, warehouse):
    table = warehouse.table(ACTORS)
    table.replace(
        make_df(
            spark,
            ACTORS.schema,
            [{"actorid": "a", "current_year": 2000, "films": [{"film": "x"}] * 50}],
        )
    )
    (file,) = Path(*table.folders(2000)).glob("*.parquet")
    title_metadata = pq.read_metadata(file).row_group(0).column(2)
    assert title_metadata.compression == "ZSTD"


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, warehouse):
    films = [
        {"film": "x", "votes": 1, "rating": 7.5, "filmid": "f"},
        {"film": ""},
        {},
    ] * 2
    rows = [
        {"actorid": str(i), "actor": "a", "current_year": 2000, "films": films}
        for i in range(50)
    ]
    table = warehouse.table(ACTORS)
    snapshots = make_df(spark, ACTORS.schema, rows)
    table.replace(snapshots)
    assert_rows_equal(table.read(), snapshots)
    (file,) = Path(*table.folders(2000)).glob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    assert [
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    ] == ["films.list.element.rating"]


def test_date_list_tiles_are_sized_by_date_count(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_MAX_TILE_BYTES", 100_000)
    date_lists = spark.range(200).withColumn(
        "dates", F.sequence(F.lit(as_day(63)), F.lit(as_day(0)))
    )
    snapshots = tiled_datelist_backfill(
        date_lists, DateListSpec(keys=("id",)), through=as_day(63)
    )
    partition_stats = snapshots.groupBy(F.spark_partition_id()).agg(
        F.sum(F.size("dates")).alias("days")
    )
    max_days, total_days = partition_stats.agg(F.max("days"), F.sum("days")).first()
    assert 4 * max_days < 100_000 and total_days == 200 * sum(range(1, 65))
