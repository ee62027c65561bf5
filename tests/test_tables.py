"""Tests for warehouse tables: constraints, atomic writes, period partitions, upserts and delivery tracking."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.regression import LinearRegressionModel

from tallyhouse.scratch import release_staged, get_scratch_root, stage
from tallyhouse.sources import files, tables
from tallyhouse.sources.models import load_model
from tallyhouse.sources.specs import ConstraintViolation, TableSpec
from tallyhouse.sources.tables import DeliveryMarker, MissingSnapshot, Warehouse
from tests.support import make_df, collect_sorted_rows, stopping_at

SCHEMA = "id string, grade string, year int"
GRADES_SPEC = TableSpec(
    "grades",
    SCHEMA,
    key=("id", "year"),
    period="year",
    domains={"grade": ("pass", "fail")},
)
NOTES_SPEC = TableSpec("notes", SCHEMA, key=("id",), nullable_key=True)
LOG_SPEC = TableSpec("log", "id string, day date", period="day")
TWO_YEAR_ROWS = [("a", None, 2001), ("a", "pass", 2000)]


@pytest.fixture
def grades(spark, warehouse):
    table = warehouse.table(GRADES_SPEC)
    table.replace(make_df(spark, SCHEMA, TWO_YEAR_ROWS))
    return table


def test_missing_table_reads_as_empty_with_schema(warehouse):
    table = warehouse.table(GRADES_SPEC)
    assert table.version() == 0
    assert (
        table.periods()
        == collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read_previous(2000))
        == []
    )
    assert table.read().dtypes == [
        ("id", "string"),
        ("grade", "string"),
        ("year", "int"),
    ]


def test_columns_are_resolved_by_name_and_cast(spark, grades):
    grades.replace(
        make_df(
            spark,
            "year bigint, extra int, grade string, id int",
            [(1999, 0, "fail", 7)],
        )
    )
    assert collect_sorted_rows(grades.read()) == [("7", "fail", 1999)]
    assert grades.periods() == [1999]


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        (
            [("b", "pass", 2000), ("b", "fail", 2000)],
            'grades: repeated key {"id":"b","year":2000}',
        ),
        ([(None, "pass", 2000)], 'grades: null key {"id":null,"year":2000}'),
        ([("b", "pass", None)], 'grades: null key {"id":"b","year":null}'),
        ([("b", "Pass", 2000)], "grades: unknown grade 'Pass'"),
    ],
)
def test_invalid_rows_are_rejected_without_modifying_table(
    spark, grades, rows, problem
):
    with pytest.raises(ConstraintViolation) as exc_info:
        grades.replace(stage(make_df(spark, SCHEMA, rows).repartition(2)))
    assert str(exc_info.value) == problem
    assert collect_sorted_rows(grades.read()) == TWO_YEAR_ROWS


def test_interrupted_write_preserves_rows_and_leaves_orphaned_directory(spark, grades):
    with stopping_at("grades"):
        grades.replace(make_df(spark, SCHEMA, [("z", "fail", 2000)]))
    assert collect_sorted_rows(grades.read()) == TWO_YEAR_ROWS
    [orphaned_dir] = grades.unused_folders()
    assert spark.read.parquet(orphaned_dir).first().id == "z"


def test_reads_have_snapshot_isolation(spark, grades):
    snapshot_df = grades.read()
    grades.replace(make_df(spark, SCHEMA, []))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(grades.read())) == (
        TWO_YEAR_ROWS,
        [],
    )


def test_replace_periods_does_not_rewrite_other_partitions(spark, grades):
    original_files = grades.read([2000]).inputFiles()
    grades.replace_periods(make_df(spark, SCHEMA, [("b", "fail", 2001)]), [2001, 2002])
    assert grades.read([2000]).inputFiles() == original_files
    assert all("year=2000" in file for file in original_files)
    assert collect_sorted_rows(grades.read()) == [
        ("a", "pass", 2000),
        ("b", "fail", 2001),
    ]
    assert grades.periods() == [2000, 2001, 2002]


def test_replace_periods_rejects_rows_outside_target_periods(spark, grades):
    with pytest.raises(ValueError, match="outside"):
        grades.replace_periods(make_df(spark, SCHEMA, [("b", "fail", 2000)]), [2001])


def test_read_previous_raises_on_missing_period(grades):
    with pytest.raises(MissingSnapshot, match="2002"):
        grades.read_previous(2003)


def test_upserts_overwrite_by_key_and_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "LOADS_PER_MERGE", 2)
    notes, expected = warehouse.table(NOTES_SPEC), {}
    for year, ids in enumerate([["a", "b", None], ["b", "c"], [None, "c"], ["a"]]):
        expected |= {id_: (id_, None, year) for id_ in ids}
        notes.upsert(make_df(spark, SCHEMA, [expected[id_] for id_ in ids]))
        assert collect_sorted_rows(notes.read()) == [
            expected[id_] for id_ in (None, "a", "b", "c") if id_ in expected
        ]
    assert len({Path(file).parent for file in notes.read().inputFiles()}) == 1


def test_append_compaction_limits_directory_count_and_write_amplification(
    spark, warehouse
):
    log = warehouse.table(LOG_SPEC)
    oldest_dirs = set()
    df = make_df(spark, LOG_SPEC.schema, [("a", date(2020, 1, 1))])
    for sequence in range(50):
        log.append(df, DeliveryMarker("feed", sequence))
        oldest_dirs.add(log.folders(date(2020, 1, 1))[0])
    assert (
        log.read().count(),
        len(log.folders(date(2020, 1, 1))),
        len(oldest_dirs),
    ) == (50, 6 + 2, 2)


def test_release_staged_deletes_only_staged_files(spark, grades):
    staged_df = stage(spark.range(3))
    stored_df = grades.read()
    staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file:")).parents[1]
    assert staging_dir.exists()
    release_staged(staged_df, stored_df)
    assert not staging_dir.exists() and collect_sorted_rows(stored_df) == TWO_YEAR_ROWS


def test_read_for_filters_by_key_only_within_broadcast_limit(
    spark, warehouse, monkeypatch
):
    notes = warehouse.table(NOTES_SPEC)
    notes.upsert(make_df(spark, SCHEMA, [(None, "old"), ("1", "old"), ("2", "old")]))
    notes.upsert(make_df(spark, SCHEMA, [("1", "new"), ("3", "new")]))
    delivery_df = make_df(spark, "id int", [(1,), (None,), (9,)])
    assert collect_sorted_rows(notes.read_for(delivery_df, "id").drop("year")) == [
        (None, "old"),
        ("1", "new"),
    ]

    monkeypatch.setattr("tallyhouse.operators.joins.MAX_BROADCAST_KEYS", 2)
    assert collect_sorted_rows(
        notes.read_for(delivery_df, "id")
    ) == collect_sorted_rows(notes.read())


def test_replacing_period_discards_its_upserts(spark, grades):
    grades.upsert(make_df(spark, SCHEMA, [("a", "fail", 2000), ("a", "fail", 2001)]))
    grades.replace_periods(make_df(spark, SCHEMA, [("a", "pass", 2001)]), [2001])
    assert collect_sorted_rows(grades.read()) == [
        ("a", "fail", 2000),
        ("a", "pass", 2001),
    ]


def test_directory_becomes_unused_once_all_its_periods_expire(spark, grades):
    grades.replace_periods(make_df(spark, SCHEMA, [("a", "fail", 2002)]), [2002])
    grades.expire_before(2001)
    assert (grades.periods(), grades.unused_folders()) == ([2001, 2002], [])
    grades.expire_before(2002)
    assert (collect_sorted_rows(grades.read()), len(grades.unused_folders())) == (
        [("a", "fail", 2002)],
        1,
    )


def test_append_records_delivery_and_is_idempotent(spark, warehouse):
    log = warehouse.table(LOG_SPEC)
    row = ("a", date(2020, 2, 29))
    for sequence in range(2):
        assert not log.has(DeliveryMarker("feed", sequence))
        for _ in range(2):
            log.append(
                make_df(spark, LOG_SPEC.schema, [row]), DeliveryMarker("feed", sequence)
            )
        assert log.has(DeliveryMarker("feed", sequence))
    assert (collect_sorted_rows(log.read()), log.periods()) == ([row, row], [row[1]])
    with pytest.raises(ValueError, match="past 0"):
        log.has(DeliveryMarker("feed", 0))


def test_append_rejects_keyed_table_and_upsert_requires_key(warehouse, grades):
    with pytest.raises(ValueError, match="use upsert"):
        grades.append(grades.read(), DeliveryMarker("feed"))
    with pytest.raises(ValueError, match="use append"):
        warehouse.table(LOG_SPEC).upsert(grades.read())


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    version_path = str(tmp_path / "0000000001.json")
    files.create_text(spark, version_path, "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, version_path, "second")
    assert files.read_text(spark, version_path) == "first"


def test_default_warehouse_paths_are_unique_under_scratch_root(spark):
    first, second = Warehouse(spark), Warehouse(spark)
    assert first.path != second.path and first.path.startswith(get_scratch_root(spark))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_scratch_root(cluster_session) == "hdfs:///shared"


def test_loading_untrained_model_raises(warehouse):
    with pytest.raises(LookupError, match="rating"):
        load_model(warehouse, "rating", LinearRegressionModel)
