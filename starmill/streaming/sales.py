"""Streaming updates to the sales fact table and the dashboard's monthly totals."""

from __future__ import annotations

from collections import ChainMap
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.aggregates import money_total
from starmill.marts.facts import (
    HEADER_COLUMNS,
    LINE_COLUMNS,
    ORDER_RANGES,
    build_sales_fact,
)
from starmill.marts.sales import sales
from starmill.marts.star import MARTS_SCHEMA, Star
from starmill.operators.columns import union_by_name
from starmill.operators.joins import filter_to_key_range
from starmill.operators.merge import deduplicate_latest
from starmill.reports.dashboard import CATEGORY_COLUMN, compute_monthly_totals
from starmill.runtime import staged
from starmill.sources.extracts import Sources
from starmill.storage import Folder
from starmill.streaming.runner import MicroBatch, run_available_now
from starmill.tables.merges import upsert_into
from starmill.tables.table import Table, build_range_partition_expr
from starmill.tables.warehouse import Warehouse

STATE_SCHEMA = "stream_state"


class SalesFactStream(NamedTuple):
    """Builds the sales fact table from order headers and lines that arrive separately and in any order.

    A line is buffered in `waiting` only until its header arrives. Unlike a stream-stream join, which would retain
    every line indefinitely, the state holds only the narrow `headers` table and the unmatched lines.
    """

    fact: Table
    headers: Table
    waiting: Table

    @classmethod
    def in_warehouse(
        cls, warehouse: Warehouse, name: str = "fct_sales_live"
    ) -> SalesFactStream:
        state_tables = (
            warehouse.table(STATE_SCHEMA, f"{name}_{suffix}")
            for suffix in ("headers", "waiting")
        )
        return cls(warehouse.table(MARTS_SCHEMA, name), *state_tables)

    def run(
        self, lines: DataFrame, headers: DataFrame, checkpoint_dir: Folder | str
    ) -> None:
        """Process all new data available in both streams."""
        tagged_streams = [
            lines.selectExpr(*LINE_COLUMNS, "false AS is_header"),
            headers.selectExpr(*HEADER_COLUMNS, "true AS is_header"),
        ]
        run_available_now(union_by_name(tagged_streams), self.apply, checkpoint_dir)

    def apply(self, batch_df: DataFrame, delivery: MicroBatch) -> None:
        """Process one micro-batch. `waiting` is committed last, so a retry after a crash sees the same lines."""
        if delivery.is_in(self.waiting):
            return
        with staged(batch_df) as staged_df:
            if not delivery.is_in(self.headers):
                new_headers = deduplicate_latest(
                    staged_df.where("is_header").select(*HEADER_COLUMNS),
                    ["salesorderid"],
                    HEADER_COLUMNS,
                )
                if self.headers.version().parts:
                    upsert_into(
                        self.headers,
                        new_headers,
                        ["salesorderid"],
                        properties=delivery.receipt,
                    )
                else:
                    partition_expr = build_range_partition_expr(
                        new_headers, "salesorderid", ORDER_RANGES
                    )
                    self.headers.replace(new_headers, partition_expr, delivery.receipt)
            lines = staged_df.where("NOT is_header").select(*LINE_COLUMNS)
            if self.waiting.exists():
                lines = lines.unionByName(self.waiting.read())
            headers = self.headers.read(self.headers.parts_of(lines))
            if not delivery.is_in(self.fact):
                self.fact.append(build_sales_fact(lines, headers), delivery.receipt)
            self.waiting.replace(
                lines.join(headers, "salesorderid", "left_anti"),
                properties=delivery.receipt,
            )


def stream_monthly_sales(
    lines: DataFrame, at_rest: Sources, totals: Table, checkpoint_dir: Folder | str
) -> None:
    """Aggregate a stream of order lines into `totals` by month and category. `at_rest` provides the static tables."""
    run_available_now(
        lines, partial(add_to_monthly_sales, at_rest, totals), checkpoint_dir
    )


def add_to_monthly_sales(
    at_rest: Sources, totals: Table, lines: DataFrame, delivery: MicroBatch
) -> None:
    """Add one micro-batch to the monthly totals, skipping it if it has already been committed."""
    if delivery.is_in(totals):
        return
    headers = filter_to_key_range(at_rest["salesorderheader"], lines, "salesorderid")
    star = Star(
        ChainMap({"salesorderdetail": lines, "salesorderheader": headers}, at_rest)
    )
    monthly_df = compute_monthly_totals(sales(star, [CATEGORY_COLUMN]))
    if totals.exists():
        grouped = totals.read().unionByName(monthly_df).groupBy("month", "category")
        monthly_df = grouped.agg(
            money_total("sales_usd").alias("sales_usd"),
            F.sum("line_count").alias("line_count"),
        )
    totals.replace(monthly_df, properties=delivery.receipt)
