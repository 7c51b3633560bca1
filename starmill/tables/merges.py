"""Atomic merges into stored tables. A failed merge leaves the table unchanged."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from starmill.functions.names import quoted
from starmill.operators.columns import align_columns
from starmill.operators.merge import (
    deduplicate_latest,
    replace_by_keys,
    replace_unless_older,
    require_keys,
    upsert,
    anti_join_on_keys,
)
from starmill.runtime import staged
from starmill.tables.table import ORIGIN_COLUMN, Table, build_range_partition_expr

logger = logging.getLogger(__name__)

_HIGH_WATER_MARK_KEY = "high_water_mark"


def evolve_schema(
    existing: StructType, incoming: StructType, add_columns: bool
) -> StructType:
    """Return the existing schema, with new columns appended if `add_columns` is set. Columns are never dropped."""
    new_fields = [field for field in incoming if field.name not in existing.names]
    if new_fields and not add_columns:
        logger.warning("ignoring new columns %s", [field.name for field in new_fields])
        return existing
    existing_names = {name.lower() for name in existing.names}
    case_conflicts = [
        field.name for field in new_fields if field.name.lower() in existing_names
    ]
    if case_conflicts:
        raise ValueError(
            f"new columns {case_conflicts} differ from stored ones only by case"
        )
    return StructType([*existing, *new_fields])


def merge_into(
    table: Table,
    load: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    *,
    add_columns: bool = False,
    renamed: Mapping[str, str] | None = None,
    partition: str | None = None,
    properties: Mapping | None = None,
) -> None:
    """Write `combine(existing rows, load)` to the table, or create the table from `load` if it does not exist.

    The load is staged first so that it is computed only once and Spark knows its size. A small load can then be
    broadcast, which avoids shuffling the existing rows. `partition` applies only when the table is created.
    `renamed` maps existing column names to new ones; renaming happens in the same commit and rewrites every partition.
    """
    if not table.exists():
        table.replace(load, partition, properties)
        return
    version, renamed = table.version(), dict(renamed or {})
    existing_schema = StructType(
        [
            StructField(renamed.get(field.name, field.name), field.dataType)
            for field in version.schema
        ]
    )
    schema = evolve_schema(
        existing_schema, load.drop(ORIGIN_COLUMN).schema, add_columns
    ).add(ORIGIN_COLUMN, StringType())
    with staged(align_columns(load, schema)) as updates:
        partition_ids = {*table.parts_of(updates), *(version.parts if renamed else ())}
        existing_df = align_columns(
            table.read(partition_ids, with_origin=True).withColumnsRenamed(renamed),
            schema,
        )
        table.replace_parts(partition_ids, combine(existing_df, updates), properties)


def upsert_into(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    action: str | None = None,
    **options,
) -> None:
    """Insert new keys and overwrite matching rows, even with nulls. `updates` must have one row per key.

    If `action` is set and the table exists, add a column of that name marking these rows as `inserted` or `updated`.
    """
    require_keys(updates, keys)
    merge_into(table, updates, partial(upsert, keys=keys, action=action), **options)


def replace_into(
    table: Table, load: DataFrame, replace_keys: Sequence[str], **options
) -> None:
    """Atomically delete all existing rows that match `load` on `replace_keys` and insert `load`."""
    require_keys(load, replace_keys)
    merge_into(table, load, partial(replace_by_keys, keys=replace_keys), **options)


def merge_latest(
    table: Table,
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **options,
) -> None:
    """Keep the latest row per key by `order` across existing and new rows, so late and replayed loads are safe."""
    require_keys(records, keys)
    combine = partial(replace_unless_older, keys=keys, order=order)
    merge_into(table, deduplicate_latest(records, keys, order), combine, **options)


def merge_increment(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    cursor_column: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    num_partitions: int = 16,
) -> None:
    """Merge `changes` past the high-water mark of `cursor_column`, applying `transform` to the latest row per key.

    The initial load is split into about `num_partitions` ranges of the first key, which must be an integer. Later
    loads rewrite only the affected partitions. The high-water mark advances after the merge, so a failure between
    the two steps only repeats an idempotent merge.
    """
    high_water_mark = table.version().properties.get(_HIGH_WATER_MARK_KEY)
    if high_water_mark is not None:
        changes = changes.where(
            col(cursor_column)
            > lit(high_water_mark).cast(changes.schema[cursor_column].dataType)
        )
    with staged(deduplicate_latest(changes, keys, [cursor_column])) as latest_df:
        updates, partition_ids = transform(latest_df), None
        if not table.version().parts:
            table.replace(
                updates,
                build_range_partition_expr(latest_df, quoted(keys[0]), num_partitions),
            )
        elif latest_df.isEmpty() or updates.isEmpty():
            return
        else:
            partition_ids = table.parts_of(latest_df)
            table.replace_parts(
                partition_ids,
                anti_join_on_keys(
                    table.read(partition_ids), latest_df, keys
                ).unionByName(updates),
            )
    table.note(
        {
            _HIGH_WATER_MARK_KEY: table.read(partition_ids)
            .agg(F.max(cursor_column).cast("string"))
            .first()[0]
        }
    )
