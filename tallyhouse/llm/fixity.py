"""Integrity checks for web archive replicas using Merkle trees.

The leaves of an archive's tree hash its records as stored. Each internal node hashes, in order, the
children that start within one offset range: 64 KB, 2 MB, 64 MB, and the whole file. Because nodes are
keyed by offset, two trees stay aligned even where corruption splits or merges records.

Hash each replica where it is stored with ``write_merkle_trees``. ``compare_merkle_trees`` then needs no
access to the archives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import Columns, map_partitions
from tallyhouse.llm.warc import read_archive_files, split_records
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.scratch import stage, temporary_path

# A leaf's node id is its offset. At each level, right-shifting an id by this many bits gives its parent's id.
_LEVEL_SHIFT_BITS = (16, 5, 5, 63)
ROOT_LEVEL = len(_LEVEL_SHIFT_BITS)
_TREE_SCHEMA = (
    "archive string, node bigint, digest binary, length bigint, readable boolean, record_id string, "
    "target_uri string, level int"
)
_LEAF_COLUMNS = ("length", "readable", "record_id", "target_uri")


def _hash_archive(name: str, content: bytes) -> Iterator[Columns]:
    """Yield each level of an archive's Merkle tree, from the leaves up."""
    records = list(split_records(name, content, with_blocks=False))
    view = memoryview(content)
    digests = {
        record.offset: hashlib.sha256(view[record.offset :][: record.length]).digest()
        for record in records
    }
    metadata = {
        "length": [record.length for record in records],
        "readable": [record.fields is not None for record in records],
        "record_id": [record.field(b"warc-record-id") for record in records],
        "target_uri": [record.field(b"warc-target-uri") for record in records],
    }
    for level, shift_bits in enumerate((*_LEVEL_SHIFT_BITS, 0)):
        level_columns = {
            "archive": [name] * len(digests),
            "level": [level] * len(digests),
        }
        yield level_columns | {
            "node": list(digests),
            "digest": list(digests.values()),
        } | metadata
        digests = {
            parent: hashlib.sha256(
                b"".join(child.to_bytes(8) + digests[child] for child in children)
            ).digest()
            for parent, children in groupby(digests, lambda node: node >> shift_bits)
        }
        metadata = dict.fromkeys(_LEAF_COLUMNS, [None] * len(digests))


def read_merkle_trees(spark: SparkSession, tree_dir: str) -> DataFrame:
    """Read the nodes written by ``write_merkle_trees``. Those at ``ROOT_LEVEL`` hold whole-archive fixity digests."""
    return spark.read.schema(_TREE_SCHEMA).parquet(tree_dir)


def write_merkle_trees(
    spark: SparkSession, archive_dir: str, tree_dir: str
) -> DataFrame:
    """Hash every archive under ``archive_dir`` and write the trees to a new directory, partitioned by level.

    No shuffle is required.
    """

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for name, content in zip(batch["archive"], batch["content"]):
                yield from _hash_archive(name.as_py(), content.as_py())

    nodes = map_partitions(
        read_archive_files(spark, archive_dir), hash_files, _TREE_SCHEMA
    )
    nodes.write.partitionBy("level").parquet(tree_dir)
    return read_merkle_trees(spark, tree_dir)


def find_candidate_leaves(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the leaves of both trees whose ancestors all differ, with ``is_expected`` marking their source."""
    all_nodes = expected.withColumn("is_expected", F.lit(True)).unionByName(
        actual.withColumn("is_expected", F.lit(False))
    )
    nodes = all_nodes.filter(F.col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        unmatched = (
            nodes.groupBy("archive", "node", "digest")
            .count()
            .filter(F.col("count") == 1)
        )
        branches = stage(
            unmatched.select(F.xxhash64("archive", "node").alias("branch"))
        )
        parent_key = F.xxhash64(
            "archive", F.shiftright("node", _LEVEL_SHIFT_BITS[level])
        )
        nodes = all_nodes.filter(F.col("level") == level).join(
            broadcast_if_small(branches), parent_key == F.col("branch"), "semi"
        )
    return nodes


def compare_merkle_trees(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row per ``archive`` and ``offset`` at which a replica differs from the ``expected`` trees.

    Roots are compared first, and only differing branches are traversed. The ``problem`` is one of:

    - ``moved``: the record is intact but at another offset in its archive, e.g. after a lost or inserted byte;
    - ``missing``: nothing starts at the expected offset;
    - ``unreadable``: the bytes at the offset cannot be parsed as a record;
    - ``altered``: the bytes parse as a record but differ from the expected one;
    - ``unexpected``: data starts at an offset where none is expected.

    Each row also has the record's ``length``, ``record_id`` and ``target_uri``, and the ``expected_sha256``
    and ``found_sha256`` of its bytes. Every record of an absent or empty archive is reported as missing.
    Identical replicas or empty inputs give empty output.
    """
    is_expected = F.col("is_expected")
    offset_window = Window.partitionBy("archive", "digest", "node")
    digest_window = Window.partitionBy("archive", "digest")
    mismatches = (
        find_candidate_leaves(expected, actual)
        .repartition("archive", "digest")
        .withColumn("sides", F.count("*").over(offset_window))
        .filter(F.col("sides") == 1)
        .withColumn(
            "moved",
            F.max(is_expected).over(digest_window)
            & ~F.min(is_expected).over(digest_window),
        )
        .filter(is_expected | ~F.col("moved"))
    )
    leaf = F.struct("digest", "moved", *_LEAF_COLUMNS)
    paired = mismatches.groupBy("archive", F.col("node").alias("offset")).agg(
        F.max(F.when(is_expected, leaf)).alias("expected"),
        F.max(F.when(~is_expected, leaf)).alias("found"),
    )
    problem = (
        F.when(F.isnull("expected"), "unexpected")
        .when(F.col("expected.moved"), "moved")
        .when(F.isnull("found"), "missing")
        .when(F.col("found.readable"), "altered")
        .otherwise("unreadable")
    )
    return paired.select(
        "archive",
        "offset",
        problem.alias("problem"),
        *(
            F.coalesce("expected", "found")[name].alias(name)
            for name in ("length", "record_id", "target_uri")
        ),
        *(
            F.lower(F.hex(f"{side}.digest")).alias(f"{side}_sha256")
            for side in ("expected", "found")
        ),
    )


def audit_replica(spark: SparkSession, primary_dir: str, replica_dir: str) -> DataFrame:
    """Hash the primary and replica archive directories and return the differences from ``compare_merkle_trees``."""
    trees = (
        write_merkle_trees(spark, archive_dir, temporary_path(spark, "trees"))
        for archive_dir in (primary_dir, replica_dir)
    )
    return compare_merkle_trees(*trees)
