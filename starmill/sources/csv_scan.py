"""Lossless CSV scanning that tracks each record's source file and record number.

Spark's CSV reader binds the columns of all files by position, cannot skip a preamble, ignores some file names,
replaces undecodable bytes, drops some quoted control characters and reads a file with quoted line breaks in
a single task. None of that is acceptable for incoming files. Here Spark splits files into byte ranges and
distributes them across tasks, and Arrow parses each range into fields.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starmill.runtime import parse_schema
from starmill.sources.csv_blocks import (
    BLOCK_BYTES,
    Block,
    CsvFormat,
    mask_quotes,
    open_csv,
    split_fields,
)
from starmill.sources.errors import BadFileError
from starmill.sources.listing import FileSet
from starmill.storage import GZIP_SUFFIX, Folder

# Struct column holding a record's lineage: the file columns listed in `carry`, then `record_no`.
SOURCE_COLUMN = "_source"

# If unset, the range size is chosen within the bounds below so that each core gets a few ranges.
RANGE_BYTES_SETTING = "spark.starmill.csv.rangeBytes"
_MIN_RANGE_BYTES = 4 << 20
_MAX_RANGE_BYTES = 32 << 20
# Sentinel position past the end of any file or record.
_OUT_OF_RANGE_POSITION = 1 << 62


class Field(NamedTuple):
    """Maps the `occurrence`-th CSV column named `heading` to output column `name`. A None heading matches any."""

    name: str
    heading: str | None
    occurrence: int = 1


class _Records(NamedTuple):
    """Records parsed from several blocks. `ranges` has one item per block, the other fields one per record."""

    ranges: Sequence[dict]
    block: np.ndarray
    number: np.ndarray
    fields: pa.ListArray

    def header_widths(self) -> np.ndarray:
        return np.array(
            [len(byte_range["header"]) for byte_range in self.ranges], np.int32
        )[self.block]


def scan_csv(
    files: FileSet,
    columns: Sequence[Field | str],
    fmt: CsvFormat,
    carry: Sequence[str] = ("name",),
    allow_surplus: bool = False,
) -> DataFrame:
    """Read `files` into `SOURCE_COLUMN` plus `columns` as strings, matched by header name in each file.

    Only empty or missing fields are null. `record_no` numbers each file's data records from 1, so if `carry`
    lists the columns that order the files, `SOURCE_COLUMN` sorts in load order. A record with more fields
    than its header raises `BadFileError` unless `allow_surplus` is set.
    """
    fields = [
        Field(column, column) if isinstance(column, str) else column
        for column in columns
    ]
    schema = StructType([StructField(field.name, StringType()) for field in fields])
    return _scan(
        files, fmt, carry, schema, partial(_project_columns, fields, allow_surplus)
    )


def scan_ragged(
    files: FileSet, fmt: CsvFormat, carry: Sequence[str] = ("name",)
) -> DataFrame:
    """Read variable-length records from `files` into `SOURCE_COLUMN`, `fields` and the header's `width`.

    Records with the same `range_start` are emitted by a single task, in file order.
    """
    return _scan(
        files,
        fmt,
        carry,
        parse_schema("fields array<string>, width int, range_start bigint"),
        _extract_all_fields,
    )


def count_records(files: FileSet, fmt: CsvFormat) -> DataFrame:
    """Scan each file fully without raising. Return its `path` and either its `records` count or first `problem`."""
    range_results = _split_into_byte_ranges(files.select("path", "size"), fmt).map(
        partial(_validate_range, fmt), "found bigint, problem string"
    )
    return (
        range_results.groupBy("path")
        .agg(
            expr("sum(found) AS found"),
            expr(
                "min_by(problem, start) FILTER (WHERE problem IS NOT NULL) AS problem"
            ),
        )
        .selectExpr("path", "if(problem IS NULL, found, NULL) AS records", "problem")
    )


def _scan(
    files: FileSet,
    fmt: CsvFormat,
    carry: Sequence[str],
    schema: StructType,
    build_columns: Callable[[_Records], list[pa.Array]],
) -> DataFrame:
    files = files.select(*dict.fromkeys(["path", "size", *carry]))
    source_type = StructType(
        [
            *(files.entries.schema[name] for name in carry),
            StructField("record_no", LongType()),
        ]
    )
    root = files.root
    source_fields = list(to_arrow_type(source_type))
    names = [SOURCE_COLUMN, *schema.names]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _read_ranges(
            root, fmt, (row for batch in batches for row in batch.to_pylist())
        ):
            file_columns = [
                pa.array(
                    [byte_range[field.name] for byte_range in records.ranges],
                    field.type,
                ).take(records.block)
                for field in source_fields[:-1]
            ]
            source_array = pa.StructArray.from_arrays(
                [*file_columns, pa.array(records.number)], fields=source_fields
            )
            yield pa.record_batch([source_array, *build_columns(records)], names=names)

    return (
        _split_into_byte_ranges(files, fmt)
        .spread()
        .mapInArrow(
            read_partition,
            StructType([StructField(SOURCE_COLUMN, source_type), *schema]),
        )
    )


def _split_into_byte_ranges(files: FileSet, fmt: CsvFormat) -> FileSet:
    """Split large uncompressed files into byte ranges, each with its initial quote state and record offset.

    Whether a range starts inside a quoted field depends on all preceding bytes. Every range is therefore first
    scanned under both initial states, in parallel, and cumulative sums over the ranges resolve the actual one.
    """
    spark = files.entries.sparkSession
    files = files.tightened()
    default_range_bytes = min(
        max(
            files.total_bytes // (4 * spark.sparkContext.defaultParallelism),
            _MIN_RANGE_BYTES,
        ),
        _MAX_RANGE_BYTES,
    )
    range_bytes = int(spark.conf.get(RANGE_BYTES_SETTING, str(default_range_bytes)))
    # The quote scan is an extra pass over the file, which only pays off for files much larger than a range.
    split_threshold = 2 * range_bytes
    if files.largest_bytes <= split_threshold or not fmt.splittable:
        return files.select(
            "*",
            "0L AS start",
            f"{_OUT_OF_RANGE_POSITION} AS stop",
            "false AS in_quotes",
            "0L AS records_before",
        )

    preceding_window = (
        Window.partitionBy(*files.entries.columns)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_byte = (
        f"if(size <= {split_threshold} OR endswith(path, '{GZIP_SUFFIX}'), 0, size - 1)"
    )
    ranges = files.select(
        "*", f"explode(sequence(0L, {last_byte}, {range_bytes}L)) AS start"
    ).select(
        "*",
        f"if(start + {range_bytes} > {last_byte}, {_OUT_OF_RANGE_POSITION}, start + {range_bytes}) AS stop",
    )
    quote_states = ranges.map(
        partial(_scan_quote_states, fmt),
        "ends_in_quotes array<int>, records array<bigint>",
    )

    # A range either flips the quote state, preserves it, or resets it (same end state for either initial state).
    # A range's initial state is therefore the parity of the flips since the last reset.
    def over_preceding(agg_expr: str) -> Column:
        return coalesce(expr(agg_expr).over(preceding_window), lit(0))

    resolved_ranges = (
        quote_states.withColumn("flips", over_preceding("sum(ends_in_quotes[0])"))
        .withColumn(
            "forgotten",
            over_preceding("max(if(ends_in_quotes[0] = ends_in_quotes[1], flips, 0))"),
        )
        .withColumn("in_quotes", expr("(flips - forgotten) % 2 = 1"))
        .withColumn("records_before", over_preceding("sum(records[int(in_quotes)])"))
    )
    return replace(files, entries=resolved_ranges)


def _scan_quote_states(
    fmt: CsvFormat, root: Folder, byte_range: dict
) -> Iterator[dict]:
    """Yield a range's final quote state and count of record starts, for an unquoted and a quoted initial state."""
    states, record_counts = [False, True], [0, 0]
    if byte_range["stop"] != _OUT_OF_RANGE_POSITION:
        # A range that fails here also fails when it is read, and the error is reported then.
        with suppress(BadFileError), open_csv(root, byte_range["path"], fmt) as csv:
            for text in csv.lines(byte_range["start"], byte_range["stop"]):
                blocks = {state: mask_quotes(text, fmt, state) for state in set(states)}
                record_counts = [
                    count + blocks[state].count_records() - state
                    for count, state in zip(record_counts, states)
                ]
                states = [blocks[state].ends_in_quotes for state in states]
    yield {"ends_in_quotes": [int(state) for state in states], "records": record_counts}


def _validate_range(fmt: CsvFormat, root: Folder, byte_range: dict) -> Iterator[dict]:
    try:
        record_count = sum(
            len(_reject_extra_fields(records).number)
            for records in _read_ranges(root, fmt, [dict(byte_range)])
        )
    except BadFileError as error:
        yield {"problem": str(error)}
    else:
        yield {"found": record_count}


def _read_ranges(
    root: Folder, fmt: CsvFormat, ranges: Iterable[dict]
) -> Iterator[_Records]:
    """Read the records in `ranges`, buffering blocks from small files so that Arrow gets large enough batches."""
    buffer: list[tuple[dict, Block]] = []
    buffered_bytes = 0
    for byte_range in ranges:
        with open_csv(root, byte_range["path"], fmt) as csv:
            byte_range["header"] = tuple(csv.header)
            for block in csv.blocks(
                byte_range["start"], byte_range["stop"], byte_range["in_quotes"]
            ):
                buffer.append((byte_range, block))
                buffered_bytes += len(block.text) + sum(map(len, block.quoted))
                if buffered_bytes >= BLOCK_BYTES // 2:
                    yield _number_records(buffer, fmt)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield _number_records(buffer, fmt)


def _number_records(buffer: Sequence[tuple[dict, Block]], fmt: CsvFormat) -> _Records:
    ranges, blocks = zip(*buffer)
    block_indices, fields = split_fields(blocks, fmt)
    record_numbers = []
    for byte_range, record_count in zip(
        ranges, np.bincount(block_indices, minlength=len(blocks))
    ):
        record_numbers.append(
            np.arange(1, record_count + 1) + byte_range["records_before"]
        )
        byte_range["records_before"] += record_count
    return _Records(ranges, block_indices, np.concatenate(record_numbers), fields)


def _reject_extra_fields(records: _Records) -> _Records:
    too_long = np.flatnonzero(
        records.fields.value_lengths().to_numpy() > records.header_widths()
    )
    if len(too_long):
        path = records.ranges[records.block[too_long[0]]]["path"]
        raise BadFileError(
            f"{path}: record {records.number[too_long[0]]} is longer than the header"
        )
    return records


def get_field_positions(fields: Sequence[Field], header: Sequence[str]) -> list[int]:
    """Return each field's index in `header`, or an out-of-range sentinel if it is missing."""
    occurrences, positions = Counter(), {}
    for position, heading in enumerate(header):
        occurrences[heading] += 1
        positions[heading, occurrences[heading]] = positions[None, position + 1] = (
            position
        )
    return [
        positions.get((field.heading, field.occurrence), _OUT_OF_RANGE_POSITION)
        for field in fields
    ]


def _project_columns(
    fields: Sequence[Field], allow_surplus: bool, records: _Records
) -> list[pa.Array]:
    records = records if allow_surplus else _reject_extra_fields(records)
    offsets = records.fields.offsets.to_numpy()
    values = records.fields.values
    lengths = np.diff(offsets)
    headers = [byte_range["header"] for byte_range in records.ranges]
    positions_by_header = {
        header: get_field_positions(fields, header) for header in set(headers)
    }
    is_empty = pc.binary_length(values).to_numpy() == 0
    columns = []
    for positions_by_block in np.array(
        [positions_by_header[header] for header in headers]
    ).T:
        positions = positions_by_block[records.block]
        is_missing = positions >= lengths
        indices = np.where(is_missing, 0, offsets[:-1] + positions)
        columns.append(
            values.take(pa.array(indices, mask=is_missing | is_empty[indices]))
        )
    return columns


def _extract_all_fields(records: _Records) -> list[pa.Array]:
    starts = np.array([byte_range["start"] for byte_range in records.ranges])
    return [
        records.fields,
        pa.array(records.header_widths()),
        pa.array(starts[records.block]),
    ]
