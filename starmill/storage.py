"""Uniform file access for the driver and executors, on local disk, HDFS or an object store."""

from __future__ import annotations

import gzip
import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from functools import cached_property
from typing import BinaryIO

from pyarrow import fs

CHUNK_BYTES = 1 << 20
EPOCH = datetime(1970, 1, 1)
GZIP_SUFFIX = ".gz"
GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]+):(?://(?P<authority>[^/]*))?(?P<path>/.*|)", re.DOTALL
)
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A directory whose files are addressed by relative paths. Paths are never URL-decoded.

    A location without a scheme is resolved against `default_fs`.
    """

    def __init__(self, location: str | os.PathLike | Folder, default_fs: str = "file:"):
        path = str(location)
        self.uri = (
            path.rstrip("/")
            if _URI.fullmatch(path)
            else default_fs.rstrip("/") + os.path.abspath(path)
        )

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, rel_path: str) -> Folder:
        return Folder(f"{self.uri}/{_validate_relative_path(rel_path)}")

    def __getstate__(self) -> dict:
        return {"uri": self.uri}

    @staticmethod
    def is_absolute(location: str | os.PathLike | Folder) -> bool:
        """Return whether `location` is a URI or an absolute path."""
        return str(location).startswith("/") or bool(_URI.fullmatch(str(location)))

    @property
    def path(self) -> str:
        """The location without its scheme and host."""
        return _URI.fullmatch(self.uri)["path"]

    @cached_property
    def _mount(self) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _URI.fullmatch(self.uri).groups()
        if scheme == "file":
            return fs.LocalFileSystem(), path
        filesystem, root_path = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
        )
        return filesystem, root_path.rstrip("/") + path

    @property
    def _system(self) -> fs.FileSystem:
        return self._mount[0]

    def _path(self, rel_path: str) -> str:
        return f"{self._mount[1]}/{_validate_relative_path(rel_path)}".rstrip("/")

    @property
    def can_rename(self) -> bool:
        """Whether renames are atomic. False on object stores, where files instead appear atomically on close."""
        return self._system.type_name in ("local", "hdfs")

    def info(self, rel_path: str = "") -> fs.FileInfo | None:
        file_info = self._system.get_file_info(self._path(rel_path))
        return None if file_info.type == fs.FileType.NotFound else file_info

    def exists(self, rel_path: str = "") -> bool:
        return self.info(rel_path) is not None

    def children(self, rel_path: str = "") -> list[fs.FileInfo]:
        """List a directory's immediate children. Return an empty list if it does not exist."""
        return self._system.get_file_info(
            fs.FileSelector(self._path(rel_path), allow_not_found=True)
        )

    def subfolders(self, rel_path: str = "") -> list[str]:
        return sorted(
            child.base_name for child in self.children(rel_path) if not child.is_file
        )

    def make_folder(self, rel_path: str = "") -> None:
        self._system.create_dir(self._path(rel_path))

    @contextmanager
    def open(self, rel_path: str, unpack: bool = False) -> Iterator[BinaryIO]:
        """Open a file for reading, decompressing gzip files if `unpack` is set."""
        with self._system.open_input_file(self._path(rel_path)) as stream:
            yield (
                gzip.GzipFile(fileobj=stream, mode="rb")
                if unpack and rel_path.endswith(GZIP_SUFFIX)
                else stream
            )

    @contextmanager
    def create(self, rel_path: str) -> Iterator[BinaryIO]:
        """Open a file for an atomic write, so that failed or retried tasks never expose partial output."""
        staging_path = final_path = self._path(rel_path)
        if self.can_rename:
            staging_path = f"{posixpath.dirname(final_path)}/.{uuid.uuid4().hex}.tmp"
        try:
            stream = self._system.open_output_stream(staging_path, compression=None)
        except FileNotFoundError:
            self._system.create_dir(posixpath.dirname(final_path))
            stream = self._system.open_output_stream(staging_path, compression=None)
        try:
            with stream:
                yield stream
        except BaseException:
            self._system.delete_file(staging_path)
            raise
        if staging_path != final_path:
            self._system.move(staging_path, final_path)

    def read_bytes(self, rel_path: str) -> bytes:
        with self.open(rel_path) as stream:
            return stream.read()

    def write_bytes(self, rel_path: str, content: bytes) -> None:
        with self.create(rel_path) as stream:
            stream.write(content)

    def publish(self, staging_path: str, final_path: str) -> None:
        """Move a staged directory to `final_path`, which must be unused. Object stores move it file by file."""
        if self.children(final_path):
            raise FileExistsError(f"{self}/{final_path} exists already")
        if self.can_rename:
            self.make_folder(posixpath.dirname(final_path))
            self._system.move(self._path(staging_path), self._path(final_path))
            return
        for file in self._system.get_file_info(
            fs.FileSelector(self._path(staging_path), recursive=True)
        ):
            if file.is_file:
                target = self._path(final_path) + file.path.removeprefix(
                    self._path(staging_path)
                )
                self._system.create_dir(posixpath.dirname(target))
                self._system.move(file.path, target)


class ScratchFolder(Folder):
    """A uniquely named temporary directory created by this run. The only folder type that supports deletion."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent / f"{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self, rel_path: str = "") -> None:
        """Delete a file or directory tree, tolerating concurrent deletes by other tasks."""
        while file_info := self.info(rel_path):
            with suppress(FileNotFoundError):
                (
                    self._system.delete_file
                    if file_info.is_file
                    else self._system.delete_dir
                )(file_info.path)


def _validate_relative_path(rel_path: str) -> str:
    if rel_path.startswith("/") or ".." in rel_path.split("/"):
        raise ValueError(f"path leaves its folder: {rel_path!r}")
    return rel_path
