"""Tests for binary fuse filters, snapshots and exact deduplication."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.llm.exact_dedup import (
    Snapshot,
    find_exact_duplicates,
    fingerprint,
    match_batch,
)
from tallyhouse.llm.fuse_filter import FuseFilter
from tallyhouse.llm.jobs import exact_duplicate_groups
from tallyhouse.llm.sources import DOCUMENTS
from tallyhouse.llm.sql import EXACT_DUPLICATE_GROUPS
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, make_corpus_df, run_sql
from tests.support import assert_rows_equal


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 100, 5000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys, absent_keys = np.split(
        np.random.default_rng(count).integers(-(2**63), 2**63 - 1, count + 100_000),
        [count],
    )
    fuse_filter = FuseFilter.build(np.concatenate((keys, keys[:5])))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() == pytest.approx(
        1 / 256, rel=0.25
    )
    assert count < 100_000 or 8 * len(fuse_filter.fingerprints) / count < 9.7


def test_sharded_prefilter_has_no_false_negatives(spark, tmp_path):
    keys_df = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    snapshot_dir = str(tmp_path / "snapshot")
    Snapshot.seal(keys_df.where("id < 1000"), snapshot_dir, keys_per_filter=300)
    candidate_ids = (
        keys_df.join(Snapshot.open(spark, snapshot_dir).screen(keys_df, lanes=3), "key")
        .toPandas()
        .id
    )
    assert (candidate_ids < 1000).sum() == 1000 and len(candidate_ids) < 1150
    with pytest.raises(AnalysisException, match="already exists"):
        Snapshot.seal(keys_df, snapshot_dir)


def test_hash_collisions_are_resolved_by_comparing_content(spark, tmp_path):
    def write_snapshot(name, rows):
        colliding_columns = {
            "key": F.octet_length("content").cast("bigint"),
            "digest": F.lit(b""),
        }
        return Snapshot.seal(
            fingerprint(make_corpus_df(spark, rows)).withColumns(colliding_columns),
            str(tmp_path / name),
            2,
        )

    previous_snapshots = [
        write_snapshot("a", [(1, "aa"), (2, "bb"), (30, "ddd")]),
        write_snapshot("b", [(4, "AA"), (5, "e")]),
        write_snapshot("c", []),
    ]
    batch = write_snapshot(
        "new",
        [(10, "Aa"), (11, "cc"), (12, "cc"), (13, "ddd"), (14, "f"), (15, "alone")],
    )
    assert_rows_equal(
        match_batch(batch, previous_snapshots).drop("digest"),
        [
            (10, 1, 10, 3, False),
            (11, 11, 12, 2, True),
            (12, 11, 12, 2, True),
            (13, 13, 30, 2, False),
            (14, 14, 14, 1, True),
            (15, 15, 15, 1, True),
        ],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "GRÖßE 🙂 \x00   é"),
        (10, LONG_TEXT.upper()),
        (11, f"{LONG_TEXT}."),
        (None, ""),
    ]
    group_by_doc_id = {
        1: (2, 3),
        2: (2, 3),
        4: (5, 3),
        5: (5, 3),
        8: (10, 2),
        10: (10, 2),
    }
    expected_groups = [
        (doc_id, *group_by_doc_id.get(doc_id, (doc_id, 1))) for doc_id, _ in rows[:-1]
    ] + [(None, 2, 3)]
    result_df = find_exact_duplicates(make_corpus_df(spark, rows), batches=3).drop(
        "text_sha256"
    )
    assert_rows_equal(
        result_df, [(*group, group[0] == group[1]) for group in expected_groups]
    )
    assert find_exact_duplicates(make_corpus_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, samples):
    source_dir = str(samples / "sf0.01")
    expected = run_sql(EXACT_DUPLICATE_GROUPS, documents=DOCUMENTS.path(source_dir))
    assert_rows_equal(exact_duplicate_groups(spark, source_dir), expected)
