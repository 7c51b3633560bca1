"""Strict casts for raw strings. Spark's casts trim and parse leniently; these each accept a single format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    regexp_extract,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType, StringType

from starmill.functions.dates import YEAR_DIGITS
from starmill.functions.names import ColumnOrName, column
from starmill.functions.text import matches

_MINUTE_TIMESTAMP_PATTERN = YEAR_DIGITS + "-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"


def cast_if_matches(text: ColumnOrName, pattern: str, type_name: str) -> Column:
    """Cast `text` to `type_name`. Return null if it does not fully match `pattern` or the cast fails."""
    return when(matches(text, pattern), column(text).try_cast(type_name))


def identifier(text: ColumnOrName) -> Column:
    """Parse a positive integer ID. Leading zeros are rejected because `1` and `01` are different raw keys."""
    return cast_if_matches(text, "[1-9][0-9]{0,17}", "bigint")


def whole_number(text: ColumnOrName, digits: int = 18) -> Column:
    """Parse an unsigned integer of up to `digits` digits, allowing a trailing `.0` from float conversion."""
    return regexp_extract(
        column(text), rf"\A([0-9]{{1,{digits}}})(?:\.0)?\z", 1
    ).try_cast("bigint")


def cents_to_units(text: ColumnOrName) -> Column:
    """Convert an amount in cents, such as `-1299` or `1299.0`, to currency units."""
    return cast_if_matches(text, r"-?[0-9]+(?:\.[0-9]+)?", "double") / 100


def flag(text: ColumnOrName) -> Column:
    """Parse `t`, `true`, `f` or `false` as a boolean, ignoring case."""
    return cast_if_matches(text, "(?i)t|true|f|false", "boolean")


def parse_minute_timestamp(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DD HH:MM` as timestamp_ntz, or return null if invalid."""
    return cast_if_matches(text, _MINUTE_TIMESTAMP_PATTERN, "timestamp_ntz")


def time_to_second(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS` with optional fractional seconds as timestamp_ntz, or return null if invalid."""
    return cast_if_matches(
        text, _MINUTE_TIMESTAMP_PATTERN + r":[0-9]{2}(?:\.[0-9]+)?", "timestamp_ntz"
    )


def epoch_time(text: ColumnOrName) -> Column:
    """Parse Unix epoch seconds (up to ten digits) as a timestamp_ntz in UTC."""
    return expr("timestamp_ntz'1970-01-01 00:00:00'") + expr(
        "interval '1' second"
    ) * whole_number(text, 10)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles. Return null if either operand is null or the denominator is zero."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def strict_cast(name: str, data_type: DataType) -> Column:
    """Cast the string column `name` to `data_type`. If a value does not fit, fail the job and report the value."""
    text = column(name)
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if isinstance(data_type, DecimalType):
        exceeds_scale = text.rlike(rf"\.[0-9]{{{data_type.scale}}}0*[1-9]")
        value = when(~exceeds_scale, value)
    error_message = concat(
        lit(f"value of {name} does not fit {data_type.simpleString()}: "), text
    )
    return when(text.isNotNull(), coalesce(value, raise_error(error_message))).alias(
        name
    )
