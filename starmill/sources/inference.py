"""Schema inference for string columns, using every value rather than a sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_and, when

from starmill.functions.casts import cast_if_matches
from starmill.functions.names import column
from starmill.functions.text import matches
from starmill.sources.csv_blocks import CsvFormat
from starmill.sources.csv_headers import scan_text
from starmill.sources.listing import FileSet

# Reject leading zeros so that zero-padded codes stay strings.
_INTEGER_PATTERN = "[+-]?(?:0|[1-9][0-9]*)"
_FLOAT_PATTERN = (
    rf"(?:{_INTEGER_PATTERN}(?:\.[0-9]*)?|[+-]?\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
)
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?"
)

_TYPES_BY_PREFERENCE = ("boolean", "int", "bigint", "double", "date", "timestamp_ntz")


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each column, in one pass. All-null columns stay strings."""
    type_masks = df.agg(
        array(*(bit_and(_compatible_type_mask(name)) for name in df.columns))
    ).first()[0]
    return {
        name: next(
            (
                type_name
                for type_name in _TYPES_BY_PREFERENCE
                if (mask or 0) & _to_type_mask(type_name)
            ),
            "string",
        )
        for name, mask in zip(df.columns, type_masks)
    }


def scan_inferred(files: FileSet, fmt: CsvFormat) -> DataFrame:
    """Read `files` using the union of their headers and cast the columns to the types from `infer_types`."""
    raw_df = scan_text(files, fmt)
    types = infer_types(raw_df) if raw_df.columns else {}
    return raw_df.select(
        *(column(name).cast(type_name).alias(name) for name, type_name in types.items())
    )


def _to_type_mask(*type_names: str) -> int:
    return sum(1 << _TYPES_BY_PREFERENCE.index(type_name) for type_name in type_names)


def _compatible_type_mask(name: str) -> Column:
    """Return a bitmask of the types that can represent the value losslessly, or null for a null value."""
    text = column(name)
    number = text.try_cast("bigint")
    integer_mask = (
        when(
            number.between(-(2**31), 2**31 - 1),
            _to_type_mask("int", "bigint", "double"),
        )
        .when(number.between(-(2**53), 2**53), _to_type_mask("bigint", "double"))
        .when(number.isNotNull(), _to_type_mask("bigint"))
        .otherwise(0)
    )
    return (
        when(
            text >= "A",
            when(matches(text, "(?i)true|false"), _to_type_mask("boolean")).otherwise(
                0
            ),
        )
        .when(matches(text, _INTEGER_PATTERN), integer_mask)
        .when(matches(text, _FLOAT_PATTERN), _to_type_mask("double"))
        .when(
            cast_if_matches(text, _DATE_PATTERN, "date").isNotNull(),
            _to_type_mask("date", "timestamp_ntz"),
        )
        .when(
            cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz").isNotNull(),
            _to_type_mask("timestamp_ntz"),
        )
        .when(text.isNotNull(), 0)
    )
