"""Test helpers for building small inputs and comparing results."""

import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import files
from tallyhouse.sources.raw import SOURCES


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_sources(source_dir, **tables):
    """Write every source table to ``source_dir`` as Parquet. Omitted tables are written empty."""
    Path(source_dir).mkdir(exist_ok=True)
    for source in SOURCES:
        pq.write_table(
            make_arrow_table(source.schema, tables.get(source.name, [])),
            source.path(str(source_dir)),
        )
    return str(source_dir)


def query(source_dir, sql):
    """Run a DuckDB query against the tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for source in SOURCES:
            connection.execute(
                f"CREATE TABLE {source.name} AS FROM '{source.path(source_dir)}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (0, 0) if value is None else (1, 0) if value == "NaN" else (2, value)


def _normalize_nan(value):
    if isinstance(value, list):
        return [_normalize_nan(item) for item in value]
    if isinstance(value, dict):
        return tuple(_normalize_nan(item) for item in value.values())
    return "NaN" if value != value else value


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples. Structs become tuples; NaN becomes "NaN" so it compares equal."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [_normalize_nan(row) for row in table.to_pylist()]


def collect_sorted_rows(result):
    """Return the output of ``collect_rows``, sorted with nulls first."""
    return sorted(collect_rows(result), key=_sort_key)


def assert_rows_equal(result, expected):
    """Assert that the rows match in any order, comparing float columns with a relative tolerance of 1e-9."""
    if not isinstance(expected, list):
        expected = collect_rows(expected)
    expected_approx = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-12)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sorted(expected, key=_sort_key)
    ]
    actual = collect_sorted_rows(result)
    first_mismatch = next(
        ((a, b) for a, b in zip(actual, expected_approx) if a != b), None
    )
    assert first_mismatch is None, first_mismatch
    assert len(actual) == len(
        expected_approx
    ), f"{len(actual)} rows instead of {len(expected_approx)}"


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping_at(table, after=0):
    """Inject a failure after rows for ``table`` are written but before they are committed, and expect it to raise.

    The first ``after`` writes to that table succeed.
    """
    original_create_text = files.create_text
    allowed_writes = iter(range(after))

    def create_text_or_fail(spark, path, text):
        if f"/{table}/versions/" in path and next(allowed_writes, None) is None:
            raise OSError("planned stop")
        original_create_text(spark, path, text)

    with mock.patch.object(files, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="planned stop"
    ):
        yield


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    previous = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


@contextmanager
def recording_writes():
    """Capture the DataFrames written as Parquet inside the block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield written_dfs


@contextmanager
def recording_jobs(spark):
    """Capture the IDs of the Spark jobs started inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    job_ids = []
    sc.addJobTag(tag)
    try:
        yield job_ids
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc._jsc.sc().statusTracker().getJobIdsForTag(tag)


def collect_shuffle_stats(*dfs):
    """Execute the DataFrames with AQE and auto-broadcast disabled; return each shuffle's columns and row count."""
    no_broadcast_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(dfs[0].sparkSession, no_broadcast_conf):
        nodes = [df.select("*")._jdf.queryExecution().executedPlan() for df in dfs]
        for plan in nodes:
            plan.execute().count()
    shuffles = []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffles.append(
                (
                    set(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return shuffles
