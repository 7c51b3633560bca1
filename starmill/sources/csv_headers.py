"""Handle schema drift across CSV files by merging their headers into a unified schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct

from starmill.findings import Findings
from starmill.runtime import create_small_dataframe
from starmill.sources.csv_blocks import CsvFormat, open_csv
from starmill.sources.csv_scan import SOURCE_COLUMN, Field, count_records, scan_csv
from starmill.sources.errors import BadFileError
from starmill.sources.listing import FileSet
from starmill.storage import Folder
from starmill.tables.table import ORIGIN_COLUMN


def read_headers(
    files: FileSet, fmt: CsvFormat, required: Sequence[str] = ()
) -> DataFrame:
    """Return one row per file and column, with its `position`, `heading` and `occurrence` in that header.

    Only the start of each file is read. A file that is unreadable, or has a missing or duplicate `required` column,
    produces one row with a `problem` instead. A file without a header produces no rows.
    """
    return files.map(
        partial(_read_file_headings, fmt, required),
        "position int, heading string, occurrence int, problem string",
    )


def count_headings(
    files: FileSet, fmt: CsvFormat, order: Sequence[str], required: Sequence[str] = ()
) -> dict[str, int]:
    """Map each heading to its maximum count in any header, in first-seen order with files sorted by `order`.

    If any header is invalid, raise `BadFileError` with `Findings` that list every affected file.
    """
    headers = read_headers(
        files.select(*dict.fromkeys(["path", *order])), fmt, required
    )
    heading_stats = (
        headers.groupBy("heading")
        .agg(
            F.min(struct(*order, "position")).alias("first_seen"),
            F.max("occurrence").alias("times"),
        )
        .orderBy(isnotnull("heading"), "first_seen")
        .take(fmt.max_headings + 1)
    )
    if heading_stats and heading_stats[0].heading is None:
        raise BadFileError(
            Findings.store(
                "bad files", headers.where("problem IS NOT NULL").select("problem")
            )
        )
    if len(heading_stats) > fmt.max_headings:
        raise BadFileError(
            f"the files have more different headings than max_headings={fmt.max_headings}"
        )
    return {row.heading: row.times for row in heading_stats}


def build_unified_fields(heading_counts: Mapping[str, int]) -> list[Field]:
    """Build the unified schema's fields. A heading duplicated in any file becomes `name_1`, `name_2`, ... in all."""
    fields = [
        Field(heading if count == 1 else f"{heading}_{occurrence}", heading, occurrence)
        for heading, count in heading_counts.items()
        for occurrence in range(1, count + 1)
    ]
    name_counts = Counter(
        [SOURCE_COLUMN, ORIGIN_COLUMN, *(field.name.lower() for field in fields)]
    )
    collisions = [field.name for field in fields if name_counts[field.name.lower()] > 1]
    if collisions:
        raise BadFileError(
            f"column names collide once repeats are numbered and case is ignored: {collisions}"
        )
    return fields


def scan_text(files: FileSet, fmt: CsvFormat) -> DataFrame:
    """Read `files` into string columns, using the union of their headers as the schema."""
    return scan_csv(
        files, build_unified_fields(count_headings(files, fmt, ["name"])), fmt, carry=[]
    ).drop(SOURCE_COLUMN)


def build_header_catalog(files: FileSet, fmt: CsvFormat) -> DataFrame:
    """Map each file's columns to their names and positions in the unified schema, built in file name order."""
    fields = build_unified_fields(count_headings(files, fmt, ["name"]))
    unified_columns = create_small_dataframe(
        files.entries.sparkSession,
        [(*field, position) for position, field in enumerate(fields, 1)],
        "name string, heading string, occurrence int, table_position int",
    )
    return (
        read_headers(files.select("path"), fmt)
        .join(unified_columns, ["heading", "occurrence"])
        .selectExpr(
            "path AS file_path",
            "position",
            "heading AS raw_name",
            "name",
            "table_position",
        )
    )


def check_files(files: FileSet, fmt: CsvFormat, required: Sequence[str]) -> DataFrame:
    """Validate each file, returning `file_path` and either its `records` count or the `problem` that blocks a merge."""
    header_errors = read_headers(files.select("path"), fmt, required).where(
        "problem IS NOT NULL"
    )
    return (
        count_records(files, fmt)
        .join(header_errors.selectExpr("path", "problem AS in_header"), "path", "left")
        .selectExpr(
            "path AS file_path",
            "if(in_header IS NULL, records, NULL) AS records",
            "substring(coalesce(in_header, problem), length(path) + 3) AS problem",
        )
    )


def _read_file_headings(
    fmt: CsvFormat, required: Sequence[str], root: Folder, file: dict
) -> Iterator[dict]:
    try:
        with open_csv(root, file["path"], fmt) as csv:
            header = csv.header
    except BadFileError as error:
        yield {"problem": str(error)}
        return
    missing = [name for name in required if name not in header]
    duplicates = [name for name in required if header.count(name) > 1]
    if header and (missing or duplicates):
        violation = "lacks" if missing else "repeats"
        yield {
            "problem": f"{file['path']}: the header {violation} the required columns {missing or duplicates}"
        }
        return
    occurrences = Counter()
    for position, heading in enumerate(header, 1):
        occurrences[heading] += 1
        yield {
            "position": position,
            "heading": heading,
            "occurrence": occurrences[heading],
        }
