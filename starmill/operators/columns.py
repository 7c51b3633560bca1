"""Schema alignment and reshaping for DataFrames whose columns are only known at runtime."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starmill.functions.casts import strict_cast
from starmill.functions.names import quoted


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise `ValueError` if `df` is missing any of `required_cols`. Names must match exactly."""
    actual_cols = df.columns
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise ValueError(
            f"unknown {description} {missing_cols}; the columns are {actual_cols}"
        )


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Align `df` to `schema` by exact column name, filling missing columns with null and dropping extra ones."""
    if df.columns == schema.names:
        return df
    actual_cols = set(df.columns)
    padded_df = df.selectExpr(
        *(
            quoted(name) if name in actual_cols else f"null AS {quoted(name)}"
            for name in schema.names
        )
    )
    return padded_df.to(schema.toNullable())


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, allowing missing columns and keeping duplicates."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in `schema`, matching by name. An invalid value fails the job."""
    require_columns(raw_df, schema.names, "declared columns")
    return raw_df.select(*(strict_cast(field.name, field.dataType) for field in schema))


def unpivot_columns(raw_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the non-key columns of an all-string DataFrame into `column_name` and `value`, keeping nulls."""
    id_cols = [quoted(key) for key in keys]
    value_cols = [quoted(name) for name in raw_df.columns if name not in keys]
    if not value_cols:
        return raw_df.selectExpr(
            *id_cols, "string(null) AS column_name", "string(null) AS value"
        ).where("false")
    return raw_df.unpivot(id_cols, value_cols, "column_name", "value")
