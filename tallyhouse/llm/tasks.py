"""Helpers for running Arrow and NumPy code inside Spark tasks with bounded memory."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import to_byte_buffer, chunk_slices, run_offsets
from tallyhouse.scratch import temporary_path
from tallyhouse.sources import files

Columns = dict[str, object]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Vectorised text processing is fastest on chunks whose arrays fit in the CPU cache.
_TEXT_CHUNK_BYTES = 256 << 10
_VECTOR_CHUNK = 4096

_contexts_with_package = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was imported from an archive already shipped with the application.
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = temporary_path(spark, f"{package_dir.name}-{uuid.uuid4().hex}.zip")
    files.create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set a byte limit on Arrow batches, unless one is already configured."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def whole_text(column: str) -> Column:
    """Sanitise a text column: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _TEXT_CHUNK_BYTES
) -> Iterator[slice]:
    """Slice ``texts`` into chunks of about ``chunk_bytes`` bytes without splitting any individual text."""
    return chunk_slices(to_byte_buffer(texts)[1], chunk_bytes)


def build_schema(
    df: DataFrame, passthrough_columns: Sequence[str], added_ddl: str
) -> StructType:
    """Build a schema from the ``passthrough_columns`` of ``df``, followed by the columns declared in ``added_ddl``."""
    return StructType(
        [*df.select(*passthrough_columns).schema, *StructType.fromDDL(added_ddl)]
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = _TEXT_CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of a text column and any additional columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in text_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(results)

    prepare_workers(spark)
    return F.arrow_udf(apply, return_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition. It must yield dicts of column name to values."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType,
    chunk_bytes: int = _TEXT_CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of ``df``, each holding about ``chunk_bytes`` bytes of the ``text`` column."""
    return map_partitions(
        df,
        lambda batches: (
            func(b[chunk])
            for b in batches
            for chunk in text_chunk_slices(b["text"], chunk_bytes)
        ),
        schema,
    )


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal integer ``keys``."""
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by their integer ``keys`` and then by ``order``.

    Unlike ``applyInArrow``, this does not make one call per group, so tiny groups are cheap. The caller must bound
    the group size. Small partitions are not coalesced, since a group's cost may not be proportional to its bytes.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for incoming in batches:
            batch = pa.concat_batches([*pending, incoming])
            if last_group_start := int(group_offsets(batch, keys)[-2]):
                yield from func(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        for batch in pending:
            yield from func(batch)

    grouped_df = df.repartition(get_shuffle_partitions(df), *keys).sortWithinPartitions(
        *keys, *order
    )
    return map_partitions(grouped_df, apply, schema)


def compute_histogram(
    df: DataFrame,
    get_bins: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    num_bins: int,
) -> np.ndarray:
    """Count how often ``get_bins`` returns each of ``num_bins`` bin indices across all rows.

    Each task accumulates one dense count vector. The vectors are summed in chunks, so the driver collects only
    ``num_bins`` values regardless of the number of tasks.
    """
    shape = (-(-num_bins // _VECTOR_CHUNK), _VECTOR_CHUNK)

    def serialize_nonzero_chunks(counts: np.ndarray) -> list[Columns]:
        nonzero_chunks = np.flatnonzero(counts.any(axis=1))
        return [
            {
                "chunk": nonzero_chunks,
                "counts": [counts[chunk].tobytes() for chunk in nonzero_chunks],
            }
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> list[Columns]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for bins in get_bins(batch):
                np.add.at(counts.ravel(), bins, 1)
        return serialize_nonzero_chunks(counts)

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                counts[row["chunk"]] += np.frombuffer(row["counts"], np.int64)
        return counts

    schema = "chunk bigint, counts binary"
    partial_df = map_partitions(df, count_partition, schema).repartition("chunk")
    totals_df = map_partitions(
        partial_df,
        lambda batches: serialize_nonzero_chunks(sum_counts(batches)),
        schema,
    )
    return sum_counts(totals_df.toArrow().to_batches()).ravel()[:num_bins]


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hash of ``keys``, in hash order, regardless of partitioning.

    Rows are pre-filtered on the hash so that each task does not contribute ``max_rows`` candidates of its own.
    """
    unit_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *keys), 11) / float(
        1 << 53
    )
    return (
        df.where(unit_hash < (2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(unit_hash)
        .limit(max_rows)
    )
