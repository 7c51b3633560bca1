"""Read feeds declared as regular with Spark's native CSV reader. No data records pass through Python.

A regular file is UTF-8, starts with its header, uses consistent line endings and has the same field count in the
header and every record. Its name does not start with `_` or `.`. Other files need `scan_csv`, which can also split
a large file across tasks; this reader processes each file in a single task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    url_decode,
)

from starmill.operators.columns import union_by_name
from starmill.sources.csv_blocks import CsvFormat, open_csv
from starmill.sources.csv_scan import (
    SOURCE_COLUMN,
    Field,
    get_field_positions,
    scan_csv,
)
from starmill.sources.errors import BadFileError, surfacing_bad_files
from starmill.sources.listing import FileSet
from starmill.storage import Folder


def scan_regular(
    files: FileSet,
    columns: Sequence[Field | str],
    fmt: CsvFormat,
    carry: Sequence[str] = ("name",),
) -> DataFrame:
    """Return the same result as `scan_csv`, except that `record_no` only orders a file's records and is not a count.

    Spark binds columns by position, so each group of files with identical headers is scanned separately.
    """
    if fmt.codec != "utf-8" or fmt.skip_lines or fmt.meta_records:
        raise ValueError("a regular feed is UTF-8 and has nothing above its header")
    fields = [
        Field(column, column) if isinstance(column, str) else column
        for column in columns
    ]
    paths_by_layout = defaultdict(list)
    with surfacing_bad_files():
        # Collecting is acceptable because Spark's reader keeps the file list on the driver anyway.
        for file in (
            files.select("path")
            .map(
                partial(_read_file_layout, fmt), "header array<string>, line_end string"
            )
            .collect()
        ):
            paths_by_layout[tuple(file.header), file.line_end].append(file.path)
    if not paths_by_layout:
        return scan_csv(files, fields, fmt, carry)
    records = union_by_name(
        [
            _read(files, paths, fields, fmt, *layout)
            for layout, paths in paths_by_layout.items()
        ]
    )
    if carry:
        decoded_uri = url_decode(replace(col("uri"), lit("+"), lit("%2B")))
        path = regexp_replace(decoded_uri, "^[a-z0-9]+:(//[^/]*)?", "")
        file_metadata = files.entries.select(
            concat(lit(f"{files.root.path}/"), "path").alias("file"), *carry
        )
        # Broadcast the metadata (one row per file). Shuffling records by file would sort whole files in single tasks.
        records = records.join(broadcast(file_metadata), path == file_metadata["file"])
    return records.select(struct(*carry, "record_no").alias(SOURCE_COLUMN), "values.*")


def _read(
    files: FileSet,
    paths: list[str],
    fields: Sequence[Field],
    fmt: CsvFormat,
    header: Sequence[str],
    line_end: str,
) -> DataFrame:
    records = files.entries.sparkSession.read.csv(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(files.root / path)) for path in paths],
        ", ".join(f"field{position} string" for position in range(len(header))),
        sep=fmt.delimiter,
        quote=fmt.quote,
        escape=fmt.quote,
        charToEscapeQuoteEscaping=fmt.quote,
        lineSep=line_end,
        header=True,
        multiLine=True,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )
    value_cols = [
        expr(f"field{position}" if position < len(header) else "string(NULL)").alias(
            field.name
        )
        for field, position in zip(fields, get_field_positions(fields, header))
    ]
    record_no = monotonically_increasing_id().alias("record_no")
    return records.select(
        col("_metadata.file_path").alias("uri"),
        record_no,
        struct(*value_cols).alias("values"),
    )


def _read_file_layout(fmt: CsvFormat, root: Folder, file: dict) -> Iterator[dict]:
    if file["path"].rpartition("/")[2].startswith(("_", ".")):
        raise BadFileError(
            f"{file['path']}: Spark's reader would skip this name; do not declare the feed regular"
        )
    with open_csv(root, file["path"], fmt) as csv:
        if csv.header:
            yield {"header": csv.header, "line_end": csv.line_end}
