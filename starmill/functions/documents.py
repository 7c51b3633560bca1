"""Parse JSON documents that may be truncated or malformed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)

from starmill.functions.names import ColumnOrName, column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "_end_of_document"


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse the given `fields` into a struct. Return null unless `text` is a single well-formed JSON object.

    `from_json` alone returns partial results for truncated input and ignores trailing text. To detect both,
    the document is wrapped in an array, followed by a sentinel that is only parsed if the document is valid.
    """
    wrapped = concat(lit("["), column(text), lit(f',{{"{_END_MARKER}":true}}]'))
    parsed = from_json(
        wrapped, f"array<struct<{fields}, {_END_MARKER} boolean>>", _STRICT_JSON_OPTIONS
    )
    # Bind the result to a lambda variable so each document is parsed only once.
    validated = transform(
        array(parsed),
        lambda pair: when((size(pair) == 2) & get(pair, 1)[_END_MARKER], pair[0]),
    )
    return validated[0]
