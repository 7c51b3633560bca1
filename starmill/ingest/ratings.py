"""Key, load order and raw table derivation for parsed records of the movie rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmill.operators.merge import current_records

RATING_KEY = ("userid", "movieid")
RATING_VALUES = ("rating", "ts")
USER_PARTITION_EXPR = "try_cast(userid AS bigint) div 1000"

# Order by run date first, so a late-arriving batch does not override batches with later run dates.
BATCH_ORDER = ("run_date", "batch_id")
RECORD_ORDER = ("file_name", "record_no")
LOAD_ORDER = (*BATCH_ORDER, *RECORD_ORDER)


def raw_ratings(records: DataFrame, as_of: str | None = None) -> DataFrame:
    """Return the latest record per key, considering only run dates on or before `as_of` (`YYYYMMDD`) if given."""
    if as_of is not None:
        records = records.where(col("run_date") <= as_of)
    return current_records(records, RATING_KEY, LOAD_ORDER).select(
        *RATING_KEY, *RATING_VALUES
    )


def split_by_arrival(
    records: DataFrame, cutoff_date: str
) -> tuple[DataFrame, DataFrame]:
    """Split records by batch arrival date: before `cutoff_date` (`YYYYMMDD`), and on or after it."""
    return records.where(col("batch_id") < cutoff_date), records.where(
        col("batch_id") >= cutoff_date
    )
