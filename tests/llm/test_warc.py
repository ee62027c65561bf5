"""Tests for WARC round trips and replica integrity audits. All pages and corruption are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime
from random import Random

import pytest

from tallyhouse.llm.fixity import (
    ROOT_LEVEL,
    audit_replica,
    compare_merkle_trees,
    write_merkle_trees,
    find_candidate_leaves,
)
from tallyhouse.llm.warc import read_archives, split_records, write_archives
from tests.support import assert_rows_equal, make_df

SCHEMA = "page_id bigint, url string, html string, archive string, content string"
CAPTURED_AT = datetime(2024, 5, 6, tzinfo=UTC)


def make_uncompressed_record(record_id, size=1500):
    block = Random(record_id).randbytes(size)
    header = f"WARC/1.0\r\nWARC-Record-ID: <urn:test:{record_id}>\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def corrupt_record(record):
    return record[:900] + bytes([record[900] ^ 4]) + record[901:]


def write_replica(directory, archives):
    directory.mkdir()
    for name, records in archives.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(b"".join(records))
    return str(directory)


def test_edge_case_pages_round_trip_through_warc_files(spark, tmp_path):
    pages = [
        (
            1,
            "http://example.org/a?b=1",
            "<p>Größe 🙂\x00</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        ),
        (2, None, None),
        (None, "http://example.org/é\r\nX: y", ""),
        (4, "http://example.org/twice", "same"),
        (4, "http://example.org/twice", "same"),
        (5, "http://example.org/long", "long " * 3_500_000),
    ]
    archive_dir = tmp_path / "archives"
    write_archives(
        make_df(spark, SCHEMA, pages).coalesce(1),
        str(archive_dir),
        CAPTURED_AT,
        records_per_file=4,
    )
    warc_files = sorted(archive_dir.glob("*.warc.gz"))
    assert [
        gzip.decompress(file.read_bytes()).count(b"WARC-Date: 2024-05-06T00:00:00Z")
        for file in warc_files
    ] == [4, 2]
    uris = {
        None: "about:blank",
        "http://example.org/é\r\nX: y": "http://example.org/%C3%A9%0D%0AX:%20y",
    }
    expected = [
        (uris.get(url, url), hashlib.md5((html or "").encode()).hexdigest())
        for _, url, html in pages
    ]
    assert_rows_equal(
        read_archives(spark, str(archive_dir)).selectExpr("target_uri", "md5(block)"),
        expected,
    )
    assert audit_replica(spark, str(archive_dir), str(archive_dir)).collect() == []


def test_empty_input_yields_no_records_or_findings(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    write_archives(make_df(spark, SCHEMA, []), archive_dir, CAPTURED_AT)
    assert (
        read_archives(spark, archive_dir).collect()
        == audit_replica(spark, archive_dir, archive_dir).collect()
        == []
    )


@pytest.mark.parametrize(
    "name, store", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_single_byte_corruption_loses_at_most_one_record(name, store):
    original = b"".join(
        store(make_uncompressed_record(record_id, 40)) for record_id in range(3)
    )
    for position in range(len(original)):
        corrupted = (
            original[:position]
            + bytes([original[position] ^ 1])
            + original[position + 1 :]
        )
        records = list(split_records(name, corrupted))
        assert (
            b"".join(corrupted[record.offset :][: record.length] for record in records)
            == corrupted
        )
        assert sum(record.block is not None for record in records) >= 2


def test_audit_reports_every_problem_type(spark, tmp_path):
    uncompressed = [
        make_uncompressed_record(record_id) for record_id in range(100, 200)
    ]
    compressed = [gzip.compress(record) for record in uncompressed]
    primary = {
        "same.warc": uncompressed,
        "in a folder/flip.warc.gz": compressed,
        "edit.warc": uncompressed,
        "cut.warc": uncompressed,
    }
    replica = primary | {
        "in a folder/flip.warc.gz": [
            *compressed[:50],
            corrupt_record(compressed[50]),
            *compressed[51:],
        ],
        "edit.warc": [
            corrupt_record(uncompressed[0]),
            *uncompressed[1:],
            make_uncompressed_record(999),
        ],
        "cut.warc": [*uncompressed[:98], uncompressed[99]],
    }
    archive_dirs = write_replica(
        tmp_path / "a", primary | {"lost.warc": uncompressed[:1]}
    ), write_replica(tmp_path / "b", replica)
    record_size = len(uncompressed[0])
    assert_rows_equal(
        audit_replica(spark, *archive_dirs).select(
            "archive", "offset", "problem", "record_id"
        ),
        [
            (
                "in a folder/flip.warc.gz",
                sum(map(len, compressed[:50])),
                "unreadable",
                "<urn:test:150>",
            ),
            ("edit.warc", 0, "altered", "<urn:test:100>"),
            ("edit.warc", 100 * record_size, "unexpected", "<urn:test:999>"),
            ("cut.warc", 98 * record_size, "missing", "<urn:test:198>"),
            ("cut.warc", 99 * record_size, "moved", "<urn:test:199>"),
            ("lost.warc", 0, "missing", "<urn:test:100>"),
        ],
    )


def test_merkle_comparison_traverses_only_mismatched_branch(spark, tmp_path):
    records = [make_uncompressed_record(record_id) for record_id in range(1000, 4000)]
    corrupted = [*records[:2500], corrupt_record(records[2500]), *records[2501:]]
    trees = []
    for replica_name, content in (("a", records), ("b", corrupted)):
        archive_dir = write_replica(
            tmp_path / replica_name, {"sound.warc": records, "other.warc": content}
        )
        trees.append(
            write_merkle_trees(
                spark, archive_dir, str(tmp_path / f"trees-{replica_name}")
            )
        )
    assert trees[0].filter(f"level = {ROOT_LEVEL}").count() == 2
    assert find_candidate_leaves(*trees).count() <= 2 * (65_536 // len(records[0]) + 1)
    (finding,) = compare_merkle_trees(*trees).collect()
    assert (finding.offset, finding.length) == (2500 * len(records[0]), len(records[0]))
    assert finding.found_sha256 == hashlib.sha256(corrupted[2500]).hexdigest()
