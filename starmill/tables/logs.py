"""Append-only log tables with a sequential ID and an insert timestamp."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from starmill.functions.dates import timestamp_ntz_literal
from starmill.functions.names import quoted
from starmill.operators.ordering import Order, add_row_numbers
from starmill.tables.table import Table

logger = logging.getLogger(__name__)

_LAST_ID_KEY = "last_id"


class AppendReport(NamedTuple):
    appended: int
    refused: int
    refused_rows: DataFrame


def append_audited(
    log_table: Table,
    df: DataFrame,
    *,
    columns: Sequence[str],
    order: Order,
    now: datetime,
    required: Sequence[str] = (),
    time_column: str = "created_at",
    check: str = "true",
) -> AppendReport:
    """Append `df`, continuing the gapless `id` sequence in `order` and setting `time_column` to `now`.

    `columns` lists the log's columns in order, including both audit columns. Rows that have a null in a `required`
    column or fail the SQL predicate `check` are rejected and do not consume an ID. Rows are not deduplicated.
    """
    is_valid = expr(
        " AND ".join(
            [
                f"({check}) IS TRUE",
                *(f"{quoted(name)} IS NOT NULL" for name in required),
            ]
        )
    )
    valid_count, rejected_count = df.agg(
        count_if(is_valid), count_if(~is_valid)
    ).first()
    last_id = log_table.version().properties.get(_LAST_ID_KEY, 0)
    numbered_df = add_row_numbers(df.where(is_valid), order, "id", start=last_id + 1)
    log_table.append(
        numbered_df.withColumn(time_column, timestamp_ntz_literal(now)).select(
            *columns
        ),
        {_LAST_ID_KEY: last_id + valid_count},
    )
    if rejected_count:
        logger.warning(
            "%s: refused %d of %d rows",
            log_table.folder,
            rejected_count,
            valid_count + rejected_count,
        )
    return AppendReport(valid_count, rejected_count, df.where(~is_valid))
