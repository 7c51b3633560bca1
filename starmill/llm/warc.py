"""Read and write WARC 1.1 (ISO 28500) files as DataFrames of records.

A record consists of a `header`, a `payload` and two CRLFs. The header holds the exact bytes before the payload: the
WARC fields and, for an HTTP message, its status line and HTTP headers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from io import BufferedReader
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring_index,
    to_json,
    when,
)

from starmill.llm.frames import map_texts, publish_table
from starmill.runtime import locate
from starmill.storage import CHUNK_BYTES, GZIP_ERRORS, Folder

TARGET_FILE_BYTES = 1 << 30
RECORD_END = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BATCH_BYTES = 4 << 20
_GZIP_WBITS = 31
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d+)[ \t]*\r?\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


class BadWarcError(ValueError):
    """Raised when a WARC file is malformed or truncated."""


def field(name: str) -> Column:
    """Extract a WARC field from `header`, or null if missing. HTTP headers with the same name are ignored."""
    warc_fields = substring_index(col("header").cast("string"), "\r\n\r\n", 1)
    return nullif(
        regexp_extract(warc_fields, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def record_id(*key_columns: Column) -> Column:
    """Build a deterministic version 8 UUID from a hash of `key_columns`."""
    digest = sha2(
        to_json(
            struct(*(column.alias(f"part{i}") for i, column in enumerate(key_columns)))
        ),
        256,
    )
    return regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def encode_target_uri(url: Column) -> Column:
    """Percent-encode whitespace so `url` is safe in a header line. A null or empty URL becomes `about:blank`."""
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def build_html_capture_header(
    fields: dict[str, Column],
    captured_at: datetime,
    n_bytes: Column,
    is_revisit: Column,
) -> Column:
    """Build the header of a response or revisit record for `n_bytes` of HTML. Null fields are omitted."""
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = concat(lit(http_prefix), n_bytes.cast("string"), lit("\r\n\r\n"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        **fields,
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(n_bytes),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def write_warc(
    records: DataFrame,
    location: Folder | str,
    file_bytes: int = TARGET_FILE_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write `.warc.gz` files with one gzip member per record, rolling over to a new file after `file_bytes`.

    Returns the `index` table (`path`, `n_records`, `n_bytes`), which is written last and acts as the commit marker.
    Files are created atomically, so failed tasks can be retried safely.
    """
    folder = locate(records.sparkSession, location)
    if folder.exists("index"):
        raise FileExistsError(f"{folder} holds an export already")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_records = (record for batch in batches for record in batch["record"])
        members = (
            zlib.compress(record.as_buffer(), level, _GZIP_WBITS)
            for record in raw_records
        )
        for file_index, first_member in zip(count(), members):
            path = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            n_records = 0
            n_bytes = 0
            with folder.create(path) as file:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
                    if n_bytes >= file_bytes:
                        break
            yield pa.record_batch(
                {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    content = concat("header", coalesce("payload", lit(b"")), lit(RECORD_END)).alias(
        "record"
    )
    files = map_texts(
        records.select(content),
        write_partition,
        "path string, n_records long, n_bytes long",
    )
    return publish_table(files, folder, "index")


def read_warc(files: DataFrame, location: Folder | str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record: `path`, `position`, `header` and `payload`.

    The `path` column of `files` is relative to `location`. Tasks stream each file one record at a time.
    A corrupt or truncated file fails the job with an error that names the file.
    """
    spark = files.sparkSession
    folder = locate(spark, location)
    schema = pa.schema(
        {
            "path": pa.string(),
            "position": pa.int64(),
            "header": pa.binary(),
            "payload": pa.binary(),
        }
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for position, (header, payload) in enumerate(
                _read_file_records(folder, path)
            ):
                rows.append((path, position, header, payload))
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch([*zip(*rows)], schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch([*zip(*rows)], schema)

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    paths = files.select("path").repartitionByRange(num_partitions, "path")
    return paths.mapInArrow(
        read_partition, "path string, position long, header binary, payload binary"
    )


def _read_file_records(folder: Folder, path: str) -> Iterator[tuple[bytes, bytes]]:
    try:
        with folder.open(path, unpack=True) as stream:
            yield from _parse_records(BufferedReader(stream, CHUNK_BYTES))
    except (BadWarcError, *GZIP_ERRORS) as error:
        raise BadWarcError(f"{path}: {error}") from error


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while line := stream.readline(CHUNK_BYTES):
        if not line.startswith(b"WARC/"):
            raise BadWarcError("a record does not start with its version")
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(warc_header)):
            raise BadWarcError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise BadWarcError("a record does not end where its Content-Length says")
        payload_offset = 0
        if _HTTP_CONTENT_TYPE_PATTERN.search(warc_header):
            payload_offset = (
                blank_line.end()
                if (blank_line := _BLANK_LINE_PATTERN.search(block))
                else len(block)
            )
        yield warc_header + block[:payload_offset], block[payload_offset:]
