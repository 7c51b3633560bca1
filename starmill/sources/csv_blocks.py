"""Executor-side CSV parsing: read file bytes into blocks of complete records and convert them to Arrow arrays.

Python only handles blocks. Arrow compute kernels split them into records and fields.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.sources.errors import BadFileError
from starmill.storage import GZIP_ERRORS, GZIP_SUFFIX, Folder

BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for a feed.

    Records end with LF or CRLF, and empty lines are skipped. A field that starts with the quote character may
    contain delimiters, line breaks and doubled quotes. Whitespace is preserved and backslashes are literal.
    The header is preceded by `skip_lines` physical lines and then `meta_records` complete records.

    Two limits make malformed input fail before it exhausts memory: `max_record_bytes` caps the size of a
    record, and `max_headings` caps the number of distinct column names across the files of one load.
    """

    encoding: str = "utf-8"
    delimiter: str = ","
    quote: str = '"'
    skip_lines: int = 0
    meta_records: int = 0
    max_record_bytes: int = 1 << 30
    max_headings: int = 10_000

    def __post_init__(self):
        codecs.lookup(self.encoding)
        if (
            len(self.delimiter) != 1
            or len(self.quote) != 1
            or len({self.delimiter, self.quote, "\r", "\n"}) != 4
        ):
            raise ValueError(
                "delimiter and quote must be two different characters other than line ends"
            )

    @cached_property
    def codec(self) -> str:
        return codecs.lookup(self.encoding).name.removesuffix("-sig")

    @cached_property
    def splittable(self) -> bool:
        """Whether decoding can start after any line-feed byte. False for wide or stateful encodings."""
        return "\n".encode(self.codec) == b"\n" and not self.codec.startswith(
            ("iso2022", "utf-7", "hz")
        )

    @cached_property
    def quoted_field(self) -> re.Pattern:
        """Regex that captures a quoted field's content, then its closing quote with any trailing text."""
        quote = re.escape(self.quote)
        separators = re.escape(self.delimiter) + r"\n"
        content = f"[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+"
        return re.compile(
            rf"{quote}(?<![^{separators}]{quote})({content})([^{separators}]*+)"
        )


class Block(NamedTuple):
    """CSV lines with each quoted field masked by one quote character, safe to split on delimiters and newlines."""

    text: str
    quoted: list[str]
    ends_in_quotes: bool
    has_stray_text: bool

    def count_records(self) -> int:
        text = self.text.strip("\n")
        if "\n\n" in text:
            text = re.sub("\n+", "\n", text)
        return text.count("\n") + bool(text)


def mask_quotes(text: str, fmt: CsvFormat, in_quotes: bool = False) -> Block:
    """Extract and mask the quoted fields in complete lines. Set `in_quotes` if `text` starts inside one."""
    if in_quotes:
        text = fmt.quote + text
    parts = fmt.quoted_field.split(text) if fmt.quote in text else [text]
    unexpected_endings = set(parts[2::3]) - {fmt.quote, fmt.quote + "\r"}
    masked = fmt.quote.join(parts[0::3]).replace("\r\n", "\n")
    return Block(
        masked,
        parts[1::3],
        ends_in_quotes="" in unexpected_endings,
        has_stray_text=bool(unexpected_endings - {""}),
    )


def split_fields(
    blocks: Sequence[Block], fmt: CsvFormat
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the block index and the unquoted fields of each record in `blocks`."""
    lines = pc.split_pattern(
        pa.array([block.text for block in blocks], pa.string()), "\n"
    )
    non_empty_mask = pc.not_equal(lines.values, "")
    fields = pc.split_pattern(lines.values.filter(non_empty_mask), fmt.delimiter)
    quoted = pa.array(
        list(chain.from_iterable(block.quoted for block in blocks)), pa.string()
    )
    if len(quoted):
        unescaped = pc.replace_substring(quoted, fmt.quote * 2, fmt.quote)
        unmasked = pc.replace_with_mask(
            fields.values, pc.equal(fields.values, fmt.quote), unescaped
        )
        fields = pa.ListArray.from_arrays(fields.offsets, unmasked)
    return pc.list_parent_indices(lines).filter(non_empty_mask).to_numpy(), fields


class CsvFile:
    """An open CSV file, initially positioned after its header. `head` holds the metadata records and the header."""

    def __init__(
        self, path: str, stream: io.BufferedReader, codec: str, fmt: CsvFormat
    ):
        self._path = path
        self._stream = stream
        self._codec = codec
        self._format = fmt
        self._position = (
            len(stream.read(3)) if stream.peek(3).startswith(codecs.BOM_UTF8) else 0
        )
        for _ in range(fmt.skip_lines):
            self._read_lines()
        self.head: list[list[str]] = []
        self.line_end = "\n"
        while len(self.head) <= fmt.meta_records and (line := self._read_lines()):
            record = self._whole_records(line)
            self.line_end = "\r\n" if line.endswith("\r\n") else "\n"
            if text := record.text.removesuffix("\n"):
                unescaped = (
                    content.replace(fmt.quote * 2, fmt.quote)
                    for content in record.quoted
                )
                self.head.append(
                    [
                        next(unescaped) if part == fmt.quote else part
                        for part in text.split(fmt.delimiter)
                    ]
                )

    @property
    def header(self) -> list[str]:
        """The column names, or an empty list if the file ends before the header."""
        return self.head[-1] if len(self.head) > self._format.meta_records else []

    def lines(self, start: int, end: int) -> Iterator[str]:
        """Yield chunks of the data lines that begin in the byte range."""
        if start > self._position:
            self._stream.seek(start - 1)
            self._position = start - 1 + len(self._stream.readline())
        while self._position < end and (
            text := self._read_lines(min(BLOCK_BYTES, end - self._position))
        ):
            yield text

    def blocks(self, start: int, end: int, in_quotes: bool) -> Iterator[Block]:
        """Read the records that begin in the byte range. Set `in_quotes` if its first line continues a quoted field."""
        if in_quotes:
            self._stream.seek(start - 1)
            self._position = start - 1 + len(self._stream.readline())
            self._rest_of_record()
        return map(self._whole_records, self.lines(start, end))

    def _read_lines(self, min_bytes: int = 0) -> str:
        data = self._stream.read(min_bytes)
        if not data.endswith(b"\n"):
            data += self._stream.readline()
        self._position += len(data)
        return data.decode(self._codec)

    def _rest_of_record(self) -> str:
        lines = []
        max_position = self._position + self._format.max_record_bytes
        while self._position < max_position and (line := self._read_lines()):
            lines.append(line)
            if (
                self._format.quote in line
                and not mask_quotes(line, self._format, in_quotes=True).ends_in_quotes
            ):
                return "".join(lines)
        if self._position >= max_position:
            raise BadFileError(
                f"{self._path}: a record exceeds max_record_bytes={self._format.max_record_bytes}"
            )
        raise BadFileError(f"{self._path}: a quote is never closed")

    def _whole_records(self, text: str) -> Block:
        block = mask_quotes(text, self._format)
        if block.ends_in_quotes:
            block = mask_quotes(text + self._rest_of_record(), self._format)
        if block.has_stray_text:
            raise BadFileError(f"{self._path}: text follows a closing quote")
        return block


@contextmanager
def open_csv(root: Folder, path: str, fmt: CsvFormat) -> Iterator[CsvFile]:
    """Open a plain or gzip CSV file. Raise `BadFileError` if it cannot be decompressed or decoded."""
    if (
        path.endswith(GZIP_SUFFIX)
        and (file_info := root.info(path))
        and not file_info.size
    ):
        raise BadFileError(f"{path}: a gzip file cannot be empty")
    try:
        with root.open(path, unpack=True) as stream:
            if fmt.splittable:
                yield CsvFile(path, io.BufferedReader(stream), fmt.codec, fmt)
            else:
                utf8_stream = pa.transcoding_input_stream(
                    pa.input_stream(stream, compression=None), fmt.codec, "utf-8"
                )
                yield CsvFile(path, io.BufferedReader(utf8_stream), "utf-8", fmt)
    except (UnicodeError, *GZIP_ERRORS) as error:
        raise BadFileError(f"{path}: {error}") from None
