"""Shared DataFrame utilities for corpus operators: materialised intermediate tables, skew joins and prefix sums."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import count
from operator import and_
from typing import Self

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from starmill.runtime import create_scratch_folder
from starmill.storage import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 8 << 20
# Target number of rows per salt bucket. Only the most frequent keys are salted, to bound the hot key list.
# Any key beyond that limit has less than 1 / `_MAX_HOT_KEYS` of the rows and is left to adaptive query execution.
_ROWS_PER_SALT = 500
_MAX_HOT_KEYS = 1000


class Workspace:
    """Manage intermediate tables in shared scratch space. They survive executor loss and are deleted on context exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = create_scratch_folder(spark, label)
        self._numbers = count()
        self._names: dict[int, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise `rows` and read them back, truncating lineage and giving Spark accurate size statistics."""
        name = f"table-{next(self._numbers)}"
        table = write_table(rows, self._folder / name)
        self._names[id(table)] = name
        return table

    def new_folder(self) -> Folder:
        """Return a new scratch folder for non-table files."""
        return self._folder / f"files-{next(self._numbers)}"

    def release(self, *tables: DataFrame) -> None:
        """Delete materialised tables to free space. They must not be read again."""
        for table in tables:
            self._folder.remove(self._names.pop(id(table)))


def keep(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in shared scratch space for the lifetime of the application."""
    return Workspace(rows.sparkSession, "result").store(rows)


def write_table(rows: DataFrame, folder: Folder, mode: str = "error") -> DataFrame:
    """Write `rows` as Parquet and read the table back. Shuffle files are cleaned up as soon as the job commits."""
    spark = rows.sparkSession
    with _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(str(folder), mode=mode, compression="zstd")
    return spark.read.schema(rows.schema).parquet(str(folder))


def publish_table(rows: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Write to a staging folder, then publish it as `name`, so an interrupted job never exposes a partial table."""
    staging_name = f"draft-{uuid.uuid4().hex}"
    write_table(rows, folder / staging_name)
    folder.publish(staging_name, name)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder / name))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to `TEXT_BATCH_BYTES`, unless a limit is already configured.

    Several copies of each batch are held outside the JVM heap, where executor memory is limited.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(TEXT_BATCH_BYTES))


def map_texts(
    rows: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, using a batch size suited to rows containing full document texts."""
    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code, since executors may not have this package installed."""
    return spark.sparkContext.broadcast(_PickledTask(value))


class _PickledTask:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def digest(content: Column) -> Column:
    """Return the first 128 bits of the content's SHA-256, for use as a grouping or join key."""
    return unhex(substring(sha2(content, 256), 1, 32))


def null_safe_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality join condition on `keys`."""
    return reduce(and_, (left[key].eqNullSafe(right[key]) for key in keys))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality."""
    right = right.select(*(col(name).alias(name) for name in right.columns))
    return left.join(right, null_safe_condition(left, right, keys), how).drop(
        *(right[key] for key in keys)
    )


def skew_join_with_counts(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join narrow `rows` to a materialised `table` that has one row per `key` and a `count` of matching rows.

    Hot keys are salted with a hash of the row, so partitioning is deterministic across task retries.
    """
    return _salted_join(rows, table, key, how, counts=table)


def skew_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like `skew_join_with_counts` when `table` has no counts.

    Counting costs an extra scan of the join key in `rows`, which should be materialised.
    """
    return _salted_join(rows, table, key, how, counts=rows.groupBy(key).count())


def _salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str, counts: DataFrame
) -> DataFrame:
    max_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        counts.where(col("count") > _ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_key_counts = dict(hot_keys.select(xxhash64(key), "count").collect())
    if not hot_key_counts:
        return rows.join(table, key, how)
    n_salts = min(max_salts, max(hot_key_counts.values()) // _ROWS_PER_SALT + 1)
    salts_per_key = expr(
        f"if(xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_counts)}), {n_salts}, 1)"
    )
    salted_rows = rows.withColumn("salt", pmod(F.hash(*rows.columns), salts_per_key))
    salted_table = table.withColumn(
        "salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_rows.join(salted_table, [key, "salt"], how).drop("salt")


def add_exclusive_prefix_sum(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add column `name` with the sum of `value` over the preceding rows of each group, sorted by `order`.

    Rows are range-partitioned so that a large group spans many tasks. Each partition computes local prefix sums,
    then adds the group's total from preceding partitions, computed from one subtotal row per partition.
    """
    partitioned = keep(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            "range", spark_partition_id()
        )
    )

    def sum_preceding(
        partition_cols: Sequence[Column | str], *order_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    subtotals = partitioned.groupBy("range", *group_cols).agg(F.sum(value).alias(value))
    offsets = subtotals.select(
        "range", *group_cols, sum_preceding(group_cols, "range").alias("base")
    )
    local_sums = partitioned.withColumn(
        name, sum_preceding(["range", *group_cols], *order)
    )
    return (
        null_safe_join(local_sums, offsets, ["range", *group_cols])
        .withColumn(name, col(name) + col("base"))
        .drop("range", "base")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `rows`, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
