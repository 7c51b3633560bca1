"""String matching and formatting expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when

from starmill.functions.names import ColumnOrName, column


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regex. Unlike `$`, this does not allow a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def like(value: ColumnOrName, pattern: str) -> Column:
    """Apply SQL LIKE to any type: `%` matches any sequence, `_` matches one character and backslashes are literal.

    Null never matches, even against `%`.
    """
    return column(value).cast("string").like(pattern.replace("\\", "\\\\"))


def full_name(*names: ColumnOrName) -> Column:
    """Join names with spaces. Nulls become empty strings, so their separators are kept."""
    return concat_ws(" ", *(coalesce(column(name), lit("")) for name in names))


def case_label(
    code: ColumnOrName, labels: Mapping[object, str], default: str
) -> Column:
    """Map a code to its label, using `default` for unmapped or null codes."""
    code = column(code)
    return coalesce(
        *(when(code == value, label) for value, label in labels.items()), lit(default)
    )
