"""Reader for spreadsheet exports with varying column order and blank padding rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmill.functions.names import quoted
from starmill.sources.csv_blocks import CsvFormat
from starmill.sources.csv_scan import SOURCE_COLUMN, Field, scan_csv
from starmill.sources.listing import FileSet


def select_columns(
    sheets: FileSet, names: Sequence[str], fmt: CsvFormat = CsvFormat()
) -> DataFrame:
    """Select columns by header name in the order of `names`, dropping rows whose first cell is blank.

    Duplicate header names resolve to the leftmost column. Columns missing from a sheet are null.
    """
    raw_df = scan_csv(
        sheets, [Field("_first_cell", heading=None), *names], fmt, carry=["path"]
    )
    non_blank_df = raw_df.where("trim(_first_cell) != ''")
    return non_blank_df.selectExpr(
        f"{SOURCE_COLUMN}.path AS file_path",
        f"{SOURCE_COLUMN}.record_no",
        *map(quoted, names),
    )
