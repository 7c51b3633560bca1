"""Audit every record in a feed's load history without replaying it batch by batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, lag, max_by, when

from starmill.operators.merge import has_key, pack_columns

OUTCOMES = ("inserted", "changed", "unchanged")


def audit_loads(
    records: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    batch_order: Sequence[str],
    record_order: Sequence[str],
) -> DataFrame:
    """Count each batch's `records` by merge outcome, assuming batches are merged in `batch_order`.

    A record counts as `missing_key` if it has no key, or `repeated` if its key occurs again later in the batch. The
    last record per key and batch is `inserted` if the key is new, otherwise `changed` or `unchanged` relative to
    the key's previous batch. Records are aggregated to one per key and batch before the shuffle, so a hot key's
    window holds only one row per batch.
    """
    per_key_and_batch = records.groupBy(
        when(has_key(keys), pack_columns(keys)).alias("key"), *batch_order
    ).agg(
        count("*").alias("records"),
        max_by(pack_columns(value_columns), pack_columns(record_order)).alias("state"),
    )
    previous_state = lag("state").over(Window.partitionBy("key").orderBy(*batch_order))
    outcome_expr = """
        CASE WHEN key IS NULL THEN NULL WHEN previous IS NULL THEN 'inserted'
             WHEN previous = state THEN 'unchanged' ELSE 'changed' END"""
    return (
        per_key_and_batch.withColumn("previous", previous_state)
        .withColumn("outcome", expr(outcome_expr))
        .groupBy(*batch_order)
        .agg(
            expr("sum(records) AS records"),
            expr("sum(if(key IS NULL, records, 0)) AS missing_key"),
            expr("sum(if(key IS NULL, 0, records - 1)) AS repeated"),
            *(expr(f"count_if(outcome = '{name}') AS {name}") for name in OUTCOMES),
        )
    )
