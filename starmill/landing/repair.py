"""Repair downloaded reports whose records have extra trailing delimiters."""

from __future__ import annotations

import codecs
import re
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    replace,
    transform,
    when,
)

from starmill.runtime import checkpoint, create_scratch_folder
from starmill.sources.csv_blocks import CsvFormat, open_csv
from starmill.sources.csv_scan import SOURCE_COLUMN, scan_ragged
from starmill.sources.errors import surfacing_bad_files
from starmill.sources.listing import FileSet, list_tree
from starmill.storage import CHUNK_BYTES, GZIP_SUFFIX, Folder


def read_records(files: FileSet, fmt: CsvFormat) -> DataFrame:
    """Read all records from one folder's files, starting at the first metadata record.

    Returns the file `name`, `record_no`, `fields` and `needs_repair`, which flags data records whose fields beyond
    the header `width` are all empty. Non-empty extra fields may hold data, so those records are not flagged.
    """
    header_df = files.select("path", "name").map(
        partial(_read_header_records, fmt), "record_no bigint, fields array<string>"
    )
    extra_fields_expr = "slice(fields, width + 1, size(fields))"
    data_df = scan_ragged(files, fmt).selectExpr(
        f"{SOURCE_COLUMN}.name",
        f"{SOURCE_COLUMN}.record_no + {fmt.meta_records + 1} AS record_no",
        "fields",
        "width",
        f"size(fields) > width AND array_join({extra_fields_expr}, '') = '' AS needs_repair",
        "range_start + 1 AS segment",
    )
    return data_df.union(
        header_df.selectExpr(
            "name", "record_no", "fields", "size(fields)", "false", "0L"
        )
    )


class RepairResult(NamedTuple):
    """The repaired `copies`, and the `records` written to them: `name`, `record_no`, `fields` and `repaired`."""

    copies: FileSet
    records: DataFrame


@contextmanager
def repaired_files(
    files: FileSet, fmt: CsvFormat, target_encoding: str = "utf-8"
) -> Iterator[RepairResult]:
    """Yield repaired copies of one folder's files, in a scratch folder that is removed when the `with` block exits.

    Source files are parsed once and not modified. To avoid a shuffle, each task writes the file range it reads as an
    encoded segment, and the segments are then concatenated. Skipped lines are not copied.
    """
    spark = files.entries.sparkSession
    scratch = create_scratch_folder(spark, "repair")
    segments = scratch / "segments"
    copies = scratch / "copies"
    records = read_records(files, fmt).selectExpr(
        "name",
        "record_no",
        "if(needs_repair, slice(fields, 1, width), fields) AS fields",
        "needs_repair AS repaired",
        "format_string('%s/%020d', name, segment) AS segment",
    )
    lines = records.withColumn("line", to_csv_line(col("fields"), fmt))
    try:
        with surfacing_bad_files():
            write_segments = partial(_write_segments, segments, target_encoding)
            records = checkpoint(
                lines.mapInArrow(write_segments, records.drop("segment").schema)
            )
        concat_segments = partial(_concat_segments, segments, copies)
        files.select("name", "size").for_each(
            lambda _, file: concat_segments(file["name"])
        )
        yield RepairResult(list_tree(spark, copies, depth=1), records)
    finally:
        scratch.remove()


def to_csv_line(fields: Column, fmt: CsvFormat) -> Column:
    """Serialize `fields` to a CSV line that round-trips, quoting only where needed."""
    needs_quoting_pattern = f"[{re.escape(fmt.delimiter + fmt.quote)}\\r\\n\\ufeff]"
    quote = lit(fmt.quote)

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(quote, replace(field, quote, lit(fmt.quote * 2)), quote)
        return when(field.rlike(needs_quoting_pattern), quoted).otherwise(field)

    line = (
        when(
            array_join(fields, "").rlike(needs_quoting_pattern),
            array_join(transform(fields, quote_if_needed), fmt.delimiter),
        )
        # Quote a single empty field, since a blank line would not be parsed as a record.
        .when(fields == array(lit("")), fmt.quote * 2).otherwise(
            array_join(fields, fmt.delimiter)
        )
    )
    return concat(line, lit("\n"))


def _read_header_records(fmt: CsvFormat, root: Folder, file: dict) -> list[dict]:
    with open_csv(root, file["path"], fmt) as csv:
        return [
            {"record_no": record_no, "fields": fields}
            for record_no, fields in enumerate(csv.head, 1)
        ]


def _write_segments(
    folder: Folder, encoding: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each record's `line` to its `segment` file, and yield the remaining columns."""

    def split_by_segment() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = [0, *pc.run_end_encode(batch["segment"]).run_ends.to_pylist()]
            yield from (batch[start:end] for start, end in pairwise(bounds))

    for segment, chunks in groupby(
        split_by_segment(), lambda batch: batch["segment"][0].as_py()
    ):
        encoder = codecs.getincrementalencoder(encoding)()
        # An encoder may emit a byte-order mark on its first call. Discard it for all but a file's first segment.
        if int(segment.rpartition("/")[2]):
            encoder.encode("")
        with folder.create(segment) as stream:
            for chunk in chunks:
                text = pc.binary_join(
                    pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["line"].cast(pa.string())
                    ),
                    "",
                )
                stream.write(encoder.encode(text[0].as_py()))
                yield chunk.drop_columns(["segment", "line"])
            stream.write(encoder.encode("", final=True))


def _concat_segments(segments: Folder, copies: Folder, name: str) -> None:
    with copies.create(name.removesuffix(GZIP_SUFFIX)) as output:
        for segment in sorted(
            child.base_name
            for child in segments.children(name)
            if child.base_name.isdigit()
        ):
            with segments.open(f"{name}/{segment}") as stream:
                shutil.copyfileobj(stream, output, CHUNK_BYTES)
