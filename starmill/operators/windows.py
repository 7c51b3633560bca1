"""Window calculations over ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    lag,
    lead,
    row_number,
)

from starmill.functions.casts import safe_divide
from starmill.operators.merge import pack_columns
from starmill.operators.ordering import Order, add_row_numbers


def trailing_mean(
    value_col: str, partition_cols: Sequence[str], order: Order, preceding: int = 2
) -> Column:
    """Return the mean of the non-null values in the current row and the `preceding` rows of its window partition.

    Each window partition is processed by one task, so use this for bounded series, such as one row per month.
    """
    window = (
        Window.partitionBy(*partition_cols).orderBy(*order).rowsBetween(-preceding, 0)
    )
    return safe_divide(F.sum(value_col).over(window), count(value_col).over(window))


def add_moving_average(
    df: DataFrame,
    value_col: str,
    partition_cols: Sequence[str],
    order: Order,
    output_col: str,
    preceding: int = 2,
    rows_per_block: int = 100_000,
) -> DataFrame:
    """Add `trailing_mean` as `output_col`, scaling to series of any length.

    Sorted rows are split into overlapping blocks, each including the last `preceding` rows of the previous block.
    """
    rows_per_block = max(rows_per_block, preceding)
    block_id_expr = f"_place div {rows_per_block}"
    target_blocks_expr = (
        f"sequence({block_id_expr}, (_place + {preceding}) div {rows_per_block})"
    )
    return (
        add_row_numbers(df, [*partition_cols, *order], "_place", start=0)
        .withColumn("_block", explode(expr(target_blocks_expr)))
        .withColumn(
            output_col,
            trailing_mean(
                value_col, ["_block", *partition_cols], ["_place"], preceding
            ),
        )
        .where(f"_block = {block_id_expr}")
        .drop("_place", "_block")
    )


def build_scd2_history(
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    date_col: str,
) -> DataFrame:
    """Build SCD Type 2 history, starting a new version for a key whenever a tracked column changes.

    `snapshots` must have at most one row per key and date, so each window is bounded by the number of days.
    `valid_to` is exclusive, and null for the current version.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    state = pack_columns(tracked_cols)
    changes_df = snapshots.withColumn(
        "_repeats", state.eqNullSafe(lag(state).over(window))
    ).where("NOT _repeats")
    return changes_df.select(
        *keys,
        row_number().over(window).alias("version"),
        *tracked_cols,
        col(date_col).alias("valid_from"),
        lead(date_col).over(window).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))
