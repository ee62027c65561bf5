"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path with its scheme, matching how Spark reports file paths."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, excluding those Spark treats as hidden, or ``[]`` if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small text file into a string."""
    file_system, path = resolve_path(spark, file)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def rename(spark: SparkSession, file: str, target: str) -> None:
    """Rename ``file`` to ``target``. Never overwrites an existing file."""
    file_system, path = resolve_path(spark, target)
    if file_system.exists(path) or not file_system.rename(
        resolve_path(spark, file)[1], path
    ):
        raise FileExistsError(target)


def create_file_atomically(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it. Never overwrites an existing file."""
    temp_file = posixpath.join(posixpath.dirname(file), f"_draft-{uuid.uuid4().hex}")
    file_system, path = resolve_path(spark, temp_file)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_file, file)


def create_text(spark: SparkSession, file: str, text: str) -> None:
    """Encode ``text`` as UTF-8 and write it with ``create_file_atomically``."""
    create_file_atomically(spark, file, text.encode())
