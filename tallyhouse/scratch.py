"""Materialize intermediate results in a shared scratch directory so that they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A single-machine session that names none gets a temporary folder. A cluster must name one,
    because its executors cannot read each other's disks.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return posixpath.join(
        get_scratch_root(spark), f"tallyhouse-{purpose}-{uuid.uuid4().hex}"
    )


def _make_folder(spark: SparkSession, purpose: str) -> str:
    folder = scratch_path(spark, purpose)
    file_system, path = files.resolve_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def _remove_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = files.resolve_path(spark, folder)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)


def temporary_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new scratch subdirectory that is deleted when the application exits."""
    return posixpath.join(_make_folder(spark, "temporary"), name)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch subdirectory and delete it when the context exits."""
    folder = _make_folder(spark, purpose)
    try:
        yield folder
    finally:
        _remove_folder(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream actions do not recompute it."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read it back, so that Spark has accurate size statistics.

    Iterative joins need this instead of ``checkpoint``: a checkpoint inherits its plan's size estimate, and
    joins multiply those estimates on every iteration. The files are kept until ``release_staged`` is called
    or the application exits.
    """
    folder = _make_folder(rows.sparkSession, "stage")
    path = posixpath.join(folder, "rows")
    rows.write.parquet(path)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _staged_folders[staged_df] = folder
    return staged_df


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files backing staged DataFrames, which must not be read afterwards. Unstaged ones are ignored."""
    for df in dfs:
        if folder := _staged_folders.pop(df, None):
            _remove_folder(df.sparkSession, folder)
