"""Read and write WARC web archives (ISO 28500), either uncompressed or with one gzip member per record."""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import Columns, map_partitions, make_text_udf, whole_text
from tallyhouse.sources import files

_GZIP_MAGIC = b"\x1f\x8b\x08"
_PLAIN_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_HEADER_BYTES = 1 << 16
_INFLATE_BYTES = 1 << 13
_HEADER_FIELD_PATTERN = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r]*)")
_URI_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_RECORDS_PER_BATCH = 256


class Record(NamedTuple):
    """A byte range of an archive. ``fields`` holds its headers by lower-case name, or None if the range is corrupt."""

    offset: int
    length: int
    fields: dict[bytes, bytes] | None = None
    block: bytes | None = None

    def field(self, name: bytes) -> str | None:
        """Return a header field as a string, or None if it is missing."""
        value = (self.fields or {}).get(name)
        return None if value is None else value.decode(errors="replace")


def _parse_header(data: bytes, offset: int) -> tuple[dict[bytes, bytes], slice] | None:
    """Parse the header at ``offset`` into its fields and the declared slice of its block, or None if invalid."""
    end = (
        data.find(_BLANK_LINE, offset, offset + _HEADER_BYTES)
        if data.startswith(_PLAIN_MAGIC, offset)
        else -1
    )
    fields = {
        name.lower(): value
        for name, value in _HEADER_FIELD_PATTERN.findall(data, offset, max(end, offset))
    }
    length = fields.get(b"content-length", b"").strip()
    if not length.isdigit() or len(length) > 18:
        return None
    return fields, slice(end + len(_BLANK_LINE), end + len(_BLANK_LINE) + int(length))


def _read_plain_record(data: bytes, offset: int, with_block: bool) -> Record | None:
    fields, block_slice = _parse_header(data, offset) or (None, None)
    if fields is None or not data.startswith(_BLANK_LINE, block_slice.stop):
        return None
    return Record(
        offset,
        block_slice.stop + len(_BLANK_LINE) - offset,
        fields,
        data[block_slice] if with_block else None,
    )


def _read_gzip_record(data: bytes, offset: int, with_block: bool) -> Record | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    position = offset
    try:
        while not decompressor.eof and (
            chunk := data[position : position + _INFLATE_BYTES]
        ):
            decompressed, position = decompressor.decompress(chunk), position + len(
                chunk
            )
            if with_block or len(content) < _HEADER_BYTES:
                content += decompressed
    except zlib.error:
        return None
    content = bytes(content)
    fields, block_slice = _parse_header(content, 0) or ({}, slice(0))
    length = position - len(decompressor.unused_data) - offset
    return (
        Record(offset, length, fields, content[block_slice] if with_block else None)
        if decompressor.eof
        else None
    )


def split_records(
    archive_name: str, data: bytes, with_blocks: bool = True
) -> Iterator[Record]:
    """Yield records covering every byte of an archive. After corrupt data, reading resumes at the next valid record."""
    reader, magic = (
        (_read_gzip_record, _GZIP_MAGIC)
        if archive_name.endswith(".gz")
        else (_read_plain_record, _PLAIN_MAGIC)
    )
    previous_end = offset = 0
    while 0 <= offset < len(data):
        if record := reader(data, offset, with_blocks):
            if offset > previous_end:
                yield Record(previous_end, offset - previous_end)
            yield record
            previous_end = offset = offset + record.length
        else:
            offset = data.find(magic, offset + 1)
    if previous_end < len(data):
        yield Record(previous_end, len(data) - previous_end)


def _build_resource_member(block: bytes, url: str, page_id: str, date: str) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    uri = quote(url, _URI_SAFE_CHARS) or "about:blank"
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {uri} {date} {digest}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    member = zlib.compress(
        "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )
    # A gzip member ends with the high byte of its uncompressed size, which is non-zero from 16 MB.
    # In that case, append an empty member so that the output still ends in a NUL byte.
    return member + zlib.compress(b"", wbits=_GZIP_WBITS) if member[-1] else member


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    records_per_file: int = 2000,
) -> None:
    """Write each page as a resource record to ``.warc.gz`` files in ``output_dir``, which must not exist yet.

    There is no shuffle, and Spark commits the files, so task retries leave no duplicates. Null HTML is
    written as an empty page and a null URL as ``about:blank``. Record ids are derived from the row, so
    duplicate rows produce identical records. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def serialize_records(blocks: pa.Array, urls: pa.Array, ids: pa.Array) -> pa.Array:
        rows = zip(
            blocks.cast(pa.binary()).to_pylist(), urls.to_pylist(), ids.to_pylist()
        )
        return pa.array(
            [_build_resource_member(*row, date)[:-1] for row in rows], pa.binary()
        )

    # Spark's text writer passes bytes through unchanged, and its NUL line separator restores each member's last byte.
    line = make_text_udf(spark, serialize_records, "binary")(
        *map(whole_text, (html_column, url_column, id_column))
    )
    pages_df.select(line.cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    ).text(output_dir, "none", "\0")
    for index, name in enumerate(files.list_names(spark, output_dir)):
        files.rename(
            spark,
            posixpath.join(output_dir, name),
            posixpath.join(output_dir, f"pages-{index:06}.warc.gz"),
        )


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load each archive under ``input_dir`` as ``archive`` (relative path) and ``content``. Spark caps files at 2 GB."""
    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    relative_path = F.substr(
        "path", F.lit(len(files.qualify_path(spark, input_dir).rstrip("/")) + 2)
    )
    return files_df.select(relative_path.alias("archive"), "content")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archives under ``input_dir`` into one row per record.

    The columns are ``archive``, ``offset``, ``length``, ``record_id``, ``type``, ``target_uri`` and ``block``.
    A corrupt byte range also produces a row, with nulls in the last four columns.
    """

    def to_row(archive_name: str, record: Record) -> tuple:
        fields = map(
            record.field, (b"warc-record-id", b"warc-type", b"warc-target-uri")
        )
        return archive_name, record.offset, record.length, *fields, record.block

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            records = (
                record
                for record in split_records(file["archive"], file["content"])
                if record.fields != {}
            )
            for chunk in batched(records, _RECORDS_PER_BATCH):
                yield dict(
                    zip(
                        columns,
                        zip(*(to_row(file["archive"], record) for record in chunk)),
                    )
                )

    columns = {"archive": "string", "offset": "bigint", "length": "bigint"}
    columns |= {
        "record_id": "string",
        "type": "string",
        "target_uri": "string",
        "block": "binary",
    }
    return map_partitions(
        read_archive_files(spark, input_dir),
        parse_partition,
        ", ".join(map(" ".join, columns.items())),
    )
