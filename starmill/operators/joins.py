"""Joins between a large table and tables with unique join keys.

Plain joins are used at every data size to preserve predicate pushdown and column pruning. Spark broadcasts a side
if its measured size is small. Otherwise both are shuffled, and adaptive query execution (AQE) handles skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from starmill.functions.names import quoted

_ROUTE_COLUMN = "_route"


class Lookup(NamedTuple):
    """A lookup table whose unique `key` is joined to `foreign_key` in the input DataFrame."""

    table: DataFrame
    foreign_key: str
    key: str


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate while allowing AQE skew join optimization. Key names and types must match on both sides.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but an aggregate
    is already partitioned by its keys. Adding a hash of the keys to the join keys forces that
    shuffle on the aggregated side.
    """
    key_hash = xxhash64(*map(quoted, keys))
    return (
        df.withColumn(_ROUTE_COLUMN, key_hash)
        .join(
            summary_df.withColumn(_ROUTE_COLUMN, key_hash), [*keys, _ROUTE_COLUMN], how
        )
        .drop(_ROUTE_COLUMN)
    )


def join_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join each lookup and append its non-key columns. Unmatched rows are kept with nulls.

    A lookup can join on a column added by an earlier one, supporting both star and snowflake schemas.
    """
    output_cols = df.columns
    for lookup_df, foreign_key, key in lookups:
        output_cols = [
            *output_cols,
            *(name for name in lookup_df.columns if name != key),
        ]
        df = df.join(lookup_df.withColumnRenamed(key, foreign_key), foreign_key, "left")
    return df.selectExpr(*map(quoted, output_cols)) if lookups else df


def join_aggregate(
    parent_df: DataFrame,
    child_df: DataFrame,
    join_key: str,
    *aggregations: Column,
    how: str = "left",
) -> DataFrame:
    """Aggregate `child_df` to the parent grain before joining, so each parent matches at most one row."""
    return parent_df.join(child_df.groupBy(join_key).agg(*aggregations), join_key, how)


def filter_to_key_range(df: DataFrame, other_df: DataFrame, join_key: str) -> DataFrame:
    """Filter `df` to the min/max range of `join_key` in `other_df`, since rows outside it cannot match.

    The bounds are pushed down to the scan. When IDs increase over time, most row groups of a large table are skipped.
    """
    min_key, max_key = other_df.agg(F.min(join_key), F.max(join_key)).first()
    return df.where(col(join_key).between(lit(min_key), lit(max_key)))
