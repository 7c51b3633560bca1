"""Distributed row numbering and ranking that avoid moving an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    split,
    struct,
)

from starmill.operators.joins import join_summary
from starmill.runtime import checkpoint

Order = Sequence[Column | str]

# Low bits that monotonically_increasing_id() uses for the row index. The upper bits hold the partition ID.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Sort by `order` and add consecutive row numbers as `output_col`, beginning at `start`.

    Rows are range partitioned, numbered within each partition and offset by the sizes of the preceding
    partitions. The sorted data is checkpointed to keep the numbers stable if an executor is lost. Rows that
    tie on `order` go to the same partition, so end `order` with a tiebreaker column.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    # Only one count per partition is collected to the driver.
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return sorted_df.withColumn(
        output_col,
        offset_array[partition_id] + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1),
    )


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add each row's 1-based rank within its group by `order` as `output_col`. Large groups span multiple tasks."""
    numbered_df = add_row_numbers(df, [*group_cols, *order], output_col).withColumn(
        "_group", struct(*group_cols)
    )
    group_starts_df = numbered_df.groupBy("_group").agg(
        F.min(output_col).alias("_start")
    )
    joined_df = join_summary(numbered_df, group_starts_df, ["_group"])
    return joined_df.withColumn(output_col, col(output_col) - col("_start") + 1).drop(
        "_group", "_start"
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Order, k: int, output_col: str
) -> DataFrame:
    """Return the first `k` rows per group by `order`, with their rank as `output_col`. Ties beyond `k` are dropped.

    Spark limits each task to `k` rows per group before the shuffle, provided `k` does not exceed
    `spark.sql.optimizer.windowGroupLimitThreshold`. To rank much of a large group, use `rank_within_groups`.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(output_col, rank).where(col(output_col) <= k)
