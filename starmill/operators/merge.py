"""Key-based merges. The latest row per key is kept in full, so its nulls are never filled from older rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, struct, when

from starmill.functions.names import quoted
from starmill.operators.columns import align_columns, require_columns
from starmill.operators.joins import join_summary


def require_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `ValueError` if `keys` is empty or any key column is missing from `df`."""
    if not keys:
        raise ValueError("a merge needs at least one key column")
    require_columns(df, keys, "key columns")


def pack_columns(column_names: Sequence[str]) -> Column:
    """Pack columns into a struct, which sorts field by field and compares null fields as equal."""
    return expr(f"struct({', '.join(map(quoted, column_names))})")


def has_key(keys: Sequence[str]) -> Column:
    """Return a predicate that checks all key columns are non-null and non-empty. Whitespace-only keys are valid."""
    return expr(
        " AND ".join(
            f"{quoted(key)} IS NOT NULL AND string({quoted(key)}) != ''" for key in keys
        )
    )


def drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key column is null or an empty string."""
    require_keys(df, keys)
    return df.where(has_key(keys))


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key according to the `order` columns. Return `df` unchanged if `keys` is empty.

    Partial aggregation runs before the shuffle, so a skewed key shuffles only one row per task.
    """
    if not keys:
        return df
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_df = df.groupBy(*map(quoted, keys)).agg(
        F.max(pack_columns([*order, *value_cols])).alias("_winner")
    )
    return latest_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_winner.{quoted(name)}"
            for name in df.columns
        )
    )


def current_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop records with missing keys and return the latest record per key."""
    return deduplicate_latest(drop_missing_keys(df, keys), keys, order)


def superseded(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return records that have a newer version. `differs` flags those whose values differ from the latest one."""
    keyed_df = drop_missing_keys(df, keys)
    sort_key = pack_columns(order)
    values = pack_columns([name for name in df.columns if name not in (*keys, *order)])
    latest_df = keyed_df.groupBy(*map(quoted, keys)).agg(
        F.max(struct(sort_key.alias("place"), values.alias("values"))).alias("_winner")
    )
    return (
        join_summary(keyed_df, latest_df, keys)
        .where(sort_key < col("_winner.place"))
        .select(
            *map(quoted, df.columns), (values != col("_winner.values")).alias("differs")
        )
    )


def anti_join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` with no matching key in `other_df`."""
    return df.join(other_df.select(*map(quoted, keys)), list(keys), "left_anti").select(
        *map(quoted, df.columns)
    )


def upsert(
    stored: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    action: str | None = None,
) -> DataFrame:
    """Insert new rows, overwrite matching rows and keep the rest. `updates` must have unique, non-null keys.

    If `action` is set, a column with that name marks each upserted row as `inserted` or `updated`.
    """
    require_keys(updates, keys)
    unchanged_df = anti_join_on_keys(stored, updates, keys)
    if action:
        existing_keys_df = stored.select(
            *map(quoted, keys), lit("updated").alias(action)
        )
        updates = (
            updates.drop(action)
            .join(existing_keys_df, list(keys), "left")
            .fillna({action: "inserted"})
        )
    return unchanged_df.unionByName(updates, allowMissingColumns=bool(action))


def replace_by_keys(
    stored: DataFrame, load: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete stored rows whose keys appear in `load`, using null-safe equality, then insert all rows of `load`."""
    require_keys(load, keys)
    return _join_on_keys(
        stored, load.select(*map(quoted, keys)).distinct(), keys, "left_anti"
    ).unionByName(load)


def replace_unless_older(
    stored: DataFrame, load: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Replace rows like `replace_by_keys`, but skip keys whose stored rows are newer by `order`. Nulls sort first.

    Within each input, all rows with the same key must have the same `order` values.
    """
    incoming_versions_df = load.select(
        *map(quoted, keys), pack_columns(order).alias("_brought")
    ).distinct()
    stored_is_newer = pack_columns(order) > col("_brought")
    skipped_keys_df = (
        _join_on_keys(stored, incoming_versions_df, keys, "left_semi", stored_is_newer)
        .select(*map(quoted, keys))
        .distinct()
    )
    updates_df = _join_on_keys(load, skipped_keys_df, keys, "left_anti")
    return _join_on_keys(
        stored, incoming_versions_df, keys, "left_anti", ~stored_is_newer
    ).unionByName(updates_df)


def _join_on_keys(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    key_conditions = [
        expr(f"_own.{quoted(key)} <=> _other.{quoted(key)}") for key in keys
    ]
    return df.alias("_own").join(
        other_df.alias("_other"), [*key_conditions, *conditions], how
    )


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of rows that differ between two versions of a table.

    `change` is `inserted`, `deleted` or `changed`. For changed rows, `changed_columns` is a comma-separated
    list of the columns that differ.
    """
    require_keys(after_df, keys)
    value_cols = [name for name in after_df.columns if name not in keys]
    old_df, new_df = (
        df.select(*map(quoted, keys), pack_columns(value_cols).alias(alias))
        for df, alias in (
            (align_columns(before_df, after_df.schema), "_old"),
            (after_df, "_new"),
        )
    )
    changed_cols = (
        when(expr(f"NOT _old.{quoted(name)} <=> _new.{quoted(name)}"), name)
        for name in value_cols
    )
    return (
        old_df.join(new_df, list(keys), "full")
        .where("NOT _old <=> _new")
        .withColumn(
            "change",
            expr(
                "if(_old IS NULL, 'inserted', if(_new IS NULL, 'deleted', 'changed'))"
            ),
        )
        .withColumn(
            "changed_columns",
            when(col("change") == "changed", concat_ws(",", *changed_cols)),
        )
        .drop("_old", "_new")
    )
