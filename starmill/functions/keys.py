"""Deterministic surrogate keys, so fact tables need no dimension lookups."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from starmill.functions.names import ColumnOrName, column

# Null placeholder and separator for key parts. Changing either invalidates stored keys.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"

NULL_KEY = hashlib.md5(NULL_PLACEHOLDER.encode(), usedforsecurity=False).hexdigest()


def concat_key(*parts: ColumnOrName) -> Column:
    """Concatenate the natural key columns into a readable, non-null string.

    Use only integers, strings and dates, because float formatting differs between engines.
    """
    return concat_ws(
        SEPARATOR,
        *(
            coalesce(column(part).cast("string"), lit(NULL_PLACEHOLDER))
            for part in parts
        ),
    )


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Return the MD5 hash of the natural key, never null. A single null part hashes to `NULL_KEY`."""
    return md5(concat_key(*parts))
