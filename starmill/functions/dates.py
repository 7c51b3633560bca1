"""Calendar period helpers and safe parsing of potentially invalid date strings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_add,
    lit,
    regexp_replace,
    trunc,
    when,
)

from starmill.functions.names import ColumnOrName, column
from starmill.functions.text import matches

GRAINS = ("week", "month", "quarter")
YEAR_DIGITS = "(?!0000)[0-9]{4}"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a timestamp_ntz literal. Plain `lit` would shift the value by the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def in_year(ts: ColumnOrName, year: int) -> Column:
    """Check whether a timestamp_ntz falls in `year`, using a range filter to allow predicate pushdown."""
    ts = column(ts)
    return (ts >= timestamp_ntz_literal(datetime(year, 1, 1))) & (
        ts < timestamp_ntz_literal(datetime(year + 1, 1, 1))
    )


def date_bucket(day: ColumnOrName, grain: str) -> Column:
    """Truncate a date to the start of its week (Monday), month, quarter or year."""
    if grain not in (*GRAINS, "year"):
        raise ValueError(f"unknown grain {grain!r}")
    return trunc(column(day).cast("date"), grain)


def safe_date(month: ColumnOrName, day: ColumnOrName) -> Column:
    """Build a date from `YYYY-MM` and a one- or two-digit day, or return null if invalid."""
    is_well_formed = matches(month, f"{YEAR_DIGITS}-[0-9]{{2}}") & matches(
        day, "[0-9]{1,2}"
    )
    return when(
        is_well_formed, concat_ws("-", column(month), column(day)).try_cast("date")
    )


def compact_date(text: ColumnOrName) -> Column:
    """Parse an eight-digit `YYYYMMDD` string as a date, or return null if invalid."""
    pattern = f"({YEAR_DIGITS})([0-9]{{2}})([0-9]{{2}})"
    return when(
        matches(text, pattern),
        regexp_replace(column(text), pattern, "$1-$2-$3").try_cast("date"),
    )


def fallback_date(
    *candidates: ColumnOrName, start: ColumnOrName, days: int = 7
) -> Column:
    """Return the first non-null candidate as a date, falling back to `days` days after `start`."""
    return coalesce(
        *(column(ts).cast("date") for ts in candidates),
        date_add(column(start).cast("date"), days),
    )
