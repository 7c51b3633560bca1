"""Profile the columns of a raw feed before it is loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, inline, lit, nullif, struct

from starmill.functions.aggregates import estimated_distinct
from starmill.functions.names import column


def profile_columns(
    df: DataFrame, group_column: str, column_names: Sequence[str]
) -> DataFrame:
    """Return row, missing and approximate distinct counts per group and string column. Empty strings count as null.

    Columns are unpivoted after the aggregation, so the table is scanned once without multiplying its rows.
    """

    def build_column_stats(name: str) -> Column:
        value = nullif(column(name), lit(""))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("missing_count"),
            estimated_distinct(value).alias("distinct_values"),
        )

    return (
        df.groupBy(group_column)
        .agg(array(*map(build_column_stats, column_names)).alias("figures"))
        .select(group_column, inline("figures"))
    )
