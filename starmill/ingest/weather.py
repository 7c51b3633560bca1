"""Parse weather API payloads, which are nested JSON but may be malformed or error responses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode_outer

from starmill.functions.casts import parse_minute_timestamp
from starmill.functions.documents import parse_json_object
from starmill.runtime import create_scratch_folder, write_and_reload
from starmill.tables.logs import AppendReport, append_audited
from starmill.tables.table import Table

OBSERVATION_COLUMNS = (
    "city",
    "temperature",
    "weather_descriptions",
    "wind_speed",
    "time",
    "utc_offset",
)
LOG_COLUMNS = (
    "id",
    "city",
    "temperature",
    "weather_descriptions",
    "wind_speed",
    "time",
    "inserted_at",
    "utc_offset",
)

# Read numbers as strings, so a malformed value nulls only that field instead of invalidating the payload.
_PAYLOAD_SCHEMA = """
    location struct<name string, localtime string, utc_offset string>,
    current struct<temperature string, wind_speed string, weather_descriptions array<string>>"""

_REJECTION_REASON_EXPR = """
    CASE WHEN body IS NULL THEN 'not_json'
         WHEN time IS NULL THEN 'no_local_time'
         WHEN coalesce(array_size(body.current.weather_descriptions), 0) = 0 THEN 'no_description' END"""


def flatten_payloads(fetches: DataFrame) -> DataFrame:
    """Replace `payload` with `OBSERVATION_COLUMNS` and `rejection`, which is null for a valid payload.

    `time` is the city's local wall-clock time, and `weather_descriptions` is the payload's first description.
    """
    passthrough_columns = [name for name in fetches.columns if name != "payload"]
    # The generator blocks predicate pushdown, which would otherwise reparse the JSON for each downstream filter.
    parsed = fetches.select(
        *passthrough_columns,
        explode_outer(array(parse_json_object("payload", _PAYLOAD_SCHEMA))).alias(
            "body"
        ),
    )
    return parsed.withColumn(
        "time", parse_minute_timestamp(col("body.location.localtime"))
    ).selectExpr(
        *passthrough_columns,
        "body.location.name AS city",
        "try_cast(body.current.temperature AS double) AS temperature",
        "get(body.current.weather_descriptions, 0) AS weather_descriptions",
        "try_cast(body.current.wind_speed AS double) AS wind_speed",
        "time",
        "body.location.utc_offset",
        f"{_REJECTION_REASON_EXPR} AS rejection",
    )


def log_observations(
    log_table: Table, fetches: DataFrame, now: datetime
) -> AppendReport:
    """Append valid observations to the weather log in fetch order, and report rejected payloads with their reasons."""
    flattened = write_and_reload(
        flatten_payloads(fetches),
        create_scratch_folder(log_table.spark, "payloads") / "flat",
    )
    return append_audited(
        log_table,
        flattened,
        columns=LOG_COLUMNS,
        order=["fetched_at", "fetch_id"],
        now=now,
        time_column="inserted_at",
        check="rejection IS NULL",
    )
