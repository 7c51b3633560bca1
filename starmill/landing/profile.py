"""Compute file sizes, checksums and row counts. Each file is streamed once and never fully loaded into memory."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame

from starmill.sources.listing import FileSet
from starmill.storage import CHUNK_BYTES, GZIP_ERRORS, Folder

FILE_STATS_SCHEMA = "content_size bigint, md5 string, row_count bigint"


def measure(stream: BinaryIO, copy_to: Callable[[bytes], object] | None = None) -> dict:
    """Compute the `FILE_STATS_SCHEMA` fields for a stream, optionally passing each chunk to `copy_to`.

    `row_count` is the number of physical lines minus one for the header. Lines end with LF, CRLF or a bare CR, and
    an unterminated last line is counted. Lines are counted on the raw bytes, so no decoding is needed.
    """
    digest = hashlib.md5(usedforsecurity=False)
    size = newline_count = 0
    last_byte = b"\n"
    while chunk := stream.read(CHUNK_BYTES):
        digest.update(chunk)
        size += len(chunk)
        newline_count += chunk.count(b"\n") - (last_byte + chunk[:1] == b"\r\n")
        if b"\r" in chunk:
            newline_count += chunk.count(b"\r") - chunk.count(b"\r\n")
        last_byte = chunk[-1:]
        if copy_to:
            copy_to(chunk)
    line_count = newline_count + (last_byte not in b"\r\n")
    return {
        "content_size": size,
        "md5": digest.hexdigest(),
        "row_count": max(line_count - 1, 0),
    }


def measure_file(root: Folder, path: str, unpack: bool = False) -> dict:
    with root.open(path, unpack) as stream:
        return measure(stream)


def copy_file(
    source_root: Folder,
    source: str,
    target_root: Folder,
    target: str,
    unpack: bool = False,
) -> dict:
    """Copy a file, decompressing it if `unpack` is set, and return its stats. An existing target must be identical."""
    if not target_root.exists(target):
        with source_root.open(source, unpack) as stream, target_root.create(
            target
        ) as output:
            return measure(stream, output.write)
    source_stats = measure_file(source_root, source, unpack)
    if source_stats != measure_file(target_root, target):
        raise FileExistsError(f"{target} exists already and differs from {source}")
    return source_stats


def profile_files(files: FileSet, unpack: bool = False) -> DataFrame:
    """Return `files` with the `FILE_STATS_SCHEMA` columns added.

    With `unpack`, the stats of a gzip file describe its decompressed content, and are null if it is corrupt.
    """
    return files.map(partial(_profile_file, unpack), FILE_STATS_SCHEMA)


def _profile_file(unpack: bool, root: Folder, file: dict) -> Iterator[dict]:
    try:
        yield measure_file(root, file["path"], unpack)
    except GZIP_ERRORS:
        yield {}
