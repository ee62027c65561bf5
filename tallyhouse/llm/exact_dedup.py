"""Incremental exact deduplication of a corpus that is ingested in batches.

Each batch is written as an immutable snapshot: its normalised texts with their digests, and binary fuse
filters over those digests. A new batch probes the filters of the earlier snapshots. Only the positives
are joined to the snapshots' buckets (texts that share a 64-bit key) and compared byte for byte.
Duplicates within the batch are grouped separately, also by their bytes. All other texts are resolved
without being shuffled, provided the candidate keys are few enough to broadcast.
"""

from __future__ import annotations

import hashlib
import math
import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.fuse_filter import FuseFilter
from tallyhouse.llm.groups import drop_flagged_duplicates
from tallyhouse.llm.tasks import (
    Columns,
    bounded_sample,
    group_offsets,
    map_groups,
    map_texts,
    build_schema,
    whole_text,
)
from tallyhouse.operators.joins import broadcast_if_small, lookup_join, null_safe_join
from tallyhouse.scratch import stage, temporary_folder

KEYS_PER_FILTER = 100_000
_FILTER_SCHEMA = "shard bigint, shards bigint, filter struct<seed:int,segment_length:int,fingerprints:binary>"
_ID_SAMPLE_SIZE = 1000


def fingerprint(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's ``id``, ASCII-lowercased ``content``, that content's SHA-256 ``digest`` and 64-bit ``key``."""

    def hash_texts(batch: pa.RecordBatch) -> Columns:
        contents = pc.ascii_lower(batch["text"]).cast(pa.binary())
        digests = [hashlib.sha256(content).digest() for content in contents.to_pylist()]
        keys = [int.from_bytes(digest[:8], signed=True) for digest in digests]
        return {"id": batch["id"], "key": keys, "digest": digests, "content": contents}

    texts = docs.select(
        F.col(id_column).alias("id"), whole_text(text_column).alias("text")
    )
    return map_texts(
        texts,
        hash_texts,
        build_schema(texts, ["id"], "key bigint, digest binary, content binary"),
    )


@dataclass(frozen=True)
class Snapshot:
    """The fingerprinted ``rows`` of one batch, with keys partitioned into ``shards`` and one filter per shard."""

    rows: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def seal(
        cls, fingerprints: DataFrame, path: str, keys_per_filter: int = KEYS_PER_FILTER
    ) -> Snapshot:
        """Write a batch as a new snapshot at ``path``. Snapshots are immutable, so this fails if one already exists."""
        spark = fingerprints.sparkSession
        fingerprints.write.parquet(posixpath.join(path, "rows"))
        keys = spark.read.schema("key bigint").parquet(posixpath.join(path, "rows"))
        num_shards = max(1, math.ceil(keys.count() / keys_per_filter))

        def build_filters(batch: pa.RecordBatch) -> Iterator[Columns]:
            for start, stop in pairwise(group_offsets(batch, ["shard"])):
                fuse_filter = FuseFilter.build(batch["key"][start:stop].to_numpy())
                yield {
                    "shard": [batch["shard"][start]],
                    "shards": [num_shards],
                    "filter": [asdict(fuse_filter)],
                }

        sharded_keys = keys.distinct().withColumn(
            "shard", F.pmod("key", F.lit(num_shards))
        )
        map_groups(
            sharded_keys, ["shard"], build_filters, _FILTER_SCHEMA
        ).write.parquet(posixpath.join(path, "filters"))
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Snapshot:
        """Load the snapshot stored at ``path``."""
        filters = spark.read.schema(_FILTER_SCHEMA).parquet(
            posixpath.join(path, "filters")
        )
        (num_shards,) = filters.agg(F.max("shards")).first()
        return cls(
            spark.read.parquet(posixpath.join(path, "rows")), filters, num_shards or 1
        )

    def screen(self, keys: DataFrame, lanes: int = 1) -> DataFrame:
        """Return the ``key`` values that may be in this snapshot.

        Keys are shuffled to their shard's filter, and each shard is salted across ``lanes`` tasks.
        """

        def probe_filters(batch: pa.RecordBatch) -> Iterator[Columns]:
            # The filter row has a null key, so it sorts first. An empty shard has no filter.
            for start, stop in pairwise(group_offsets(batch, ["shard", "lane"])):
                if filter_fields := batch["filter"][start].as_py():
                    probe_keys = batch["key"][start + 1 : stop].to_numpy()
                    yield {
                        "key": probe_keys[
                            FuseFilter(**filter_fields).may_contain(probe_keys)
                        ]
                    }

        partition_columns = {
            "shard": F.pmod("key", F.lit(self.shards)),
            "lane": F.pmod(F.hash("key"), F.lit(lanes)),
        }
        filters = self.filters.drop("shards").withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
        )
        keys_and_filters = (
            keys.select("key")
            .withColumns(partition_columns)
            .unionByName(filters, allowMissingColumns=True)
        )
        return map_groups(
            keys_and_filters,
            ["shard", "lane"],
            probe_filters,
            "key bigint",
            order=["key"],
        )


def _group_by_content(rows: DataFrame, summary_column: str) -> DataFrame:
    summary = F.struct(
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        F.count("*").alias("rows"),
    )
    return rows.groupBy("key", "content").agg(summary.alias(summary_column))


def match_batch(batch: Snapshot, history: Sequence[Snapshot]) -> DataFrame:
    """For each row of ``batch``, summarise all rows seen so far with the same content, including itself.

    Returns the row's ``id`` and ``digest``, the group's minimum and maximum ids ``first_id`` and ``keep_id``,
    its ``group_size``, and ``is_new``, which is true if the content is in no snapshot of ``history``.
    """
    key_counts = stage(batch.rows.groupBy("key").count())
    positives = [
        stage(snapshot.screen(key_counts, math.ceil(batch.shards / snapshot.shards)))
        for snapshot in history
    ]
    buckets = [
        snapshot.rows.join(broadcast_if_small(keys), "key", "left_semi")
        for snapshot, keys in zip(history, positives)
    ]
    candidate_keys = broadcast_if_small(
        reduce(
            DataFrame.union,
            positives,
            key_counts.filter(F.col("count") > 1).select("key"),
        )
    )

    candidate_rows = batch.rows.join(candidate_keys, "key", "left_semi")
    stored_groups = _group_by_content(
        reduce(DataFrame.unionByName, buckets, candidate_rows.limit(0)), "stored"
    )
    groups = _group_by_content(candidate_rows, "fresh").join(
        stored_groups, ["key", "content"], "left"
    )
    compared_rows = lookup_join(candidate_rows, groups, ["key", "content"]).select(
        "id",
        "digest",
        F.least("fresh.first", "stored.first").alias("first_id"),
        F.greatest("fresh.last", "stored.last").alias("keep_id"),
        (F.col("fresh.rows") + F.zeroifnull("stored.rows")).alias("group_size"),
        F.isnull("stored").alias("is_new"),
    )
    unique_rows = batch.rows.join(candidate_keys, "key", "left_anti")
    return compared_rows.union(
        unique_rows.select("id", "digest", "id", "id", F.lit(1), F.lit(True))
    )


def _split_by_id_range(
    docs: DataFrame, id_column: str, batches: int
) -> list[DataFrame]:
    """Split ``docs`` into at most ``batches`` id ranges of roughly equal size. Null ids go in the last range."""
    ids = F.col(id_column)
    sample = sorted(
        row[0]
        for row in bounded_sample(
            docs.select(ids).dropna(), _ID_SAMPLE_SIZE, id_column
        ).collect()
    )
    splits, remaining = [], docs
    for boundary in sorted(
        {sample[len(sample) * i // batches] for i in range(1, batches) if sample}
    ):
        splits.append(remaining.filter(ids < boundary))
        remaining = docs.filter((ids >= boundary) | ids.isNull())
    return [*splits, remaining]


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    batches: int = 2,
) -> DataFrame:
    """Group a whole corpus by text, ingesting it as ``batches`` snapshots in id order.

    Texts are compared byte for byte after ASCII lowercasing; null equals empty. Returns one row per input
    row: its id, ``keep_id`` (the maximum id in its group), ``group_size``, ``kept`` (whether its id is
    ``keep_id``), and the ``text_sha256`` of the normalised text. Other columns are ignored.

    Repeated rows count towards the group size and get the same result. A null id ranks lowest. Empty input
    gives empty output.
    """
    snapshots, matches = [], []
    with temporary_folder(docs.sparkSession, "snapshots") as snapshot_dir:
        for index, batch_docs in enumerate(
            _split_by_id_range(docs, id_column, batches)
        ):
            batch = Snapshot.seal(
                fingerprint(batch_docs, id_column, text_column),
                posixpath.join(snapshot_dir, str(index)),
            )
            matches.append(match_batch(batch, snapshots))
            snapshots.append(batch)
        rows = stage(reduce(DataFrame.union, matches))
    # A group's first_id is stable across batches, and the last batch it appears in has its final totals.
    group_keys = ["digest", "first_id"]
    totals = rows.groupBy(group_keys).agg(
        F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
    )
    return null_safe_join(rows.select("id", *group_keys), totals, group_keys).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate ``docs``, keeping the maximum id of each group from ``find_exact_duplicates``."""
    groups = find_exact_duplicates(docs, id_column, text_column)
    return drop_flagged_duplicates(
        docs, groups.filter(F.col("group_size") > 1), id_column, text_column
    )
