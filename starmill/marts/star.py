"""The sales star schema: model definitions, their dependencies and their data quality tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from starmill.marts import dimensions
from starmill.marts.facts import LINE_KEY, RELATIONSHIPS, build_sales_fact
from starmill.marts.sales import wide_sales
from starmill.quality.checks import ColumnTests
from starmill.runtime import run_concurrently, write_and_reload
from starmill.sources.extracts import Extracts, Sources
from starmill.storage import Folder

MARTS_SCHEMA = "marts"

_LINE_FIELDS = (*LINE_KEY, "unitprice", "orderqty")


class Model(NamedTuple):
    """A model definition and its tests. `build` reads its sources and upstream models from the given `Star`."""

    build: Callable[[Sources], DataFrame]
    tests: ColumnTests


MODELS = {
    "dim_product": Model(
        lambda star: dimensions.build_product_dimension(
            star["product"], star["code_lists"]
        ),
        ColumnTests(keys=("product_key", "productid"), not_null=("product_name",)),
    ),
    "dim_address": Model(
        lambda star: dimensions.build_address_dimension(
            star["address"], star["code_lists"]
        ),
        ColumnTests(keys=("address_key", "addressid")),
    ),
    "dim_customer": Model(
        lambda star: dimensions.build_customer_dimension(
            star["salescustomer"], star["person"], star["store"]
        ),
        ColumnTests(keys=("customer_key", "customerid")),
    ),
    "dim_credit_card": Model(
        lambda star: dimensions.build_credit_card_dimension(
            star["salesorderheader"], star["creditcard"]
        ),
        ColumnTests(keys=("creditcardid",), not_null=("creditcard_key", "cardtype")),
    ),
    "dim_order_status": Model(
        lambda star: dimensions.build_order_status_dimension(star["salesorderheader"]),
        ColumnTests(keys=("order_status_key", "order_status")),
    ),
    "dim_date": Model(
        lambda star: dimensions.build_date_dimension(star["salesorderheader"]),
        ColumnTests(keys=("date_key", "date_day")),
    ),
    "fct_sales": Model(
        lambda star: build_sales_fact(
            star["salesorderdetail"], star["salesorderheader"]
        ),
        ColumnTests(
            keys=("sales_key",),
            not_null=(*_LINE_FIELDS, *(rel.fact_key for rel in RELATIONSHIPS)),
        ),
    ),
    "obt_sales": Model(
        wide_sales, ColumnTests(keys=("sales_key",), not_null=_LINE_FIELDS)
    ),
}


class Star(Sources):
    """A mapping of source tables and `MODELS` by name. Each model's DataFrame is built on first access and reused."""

    def __init__(self, sources: Sources):
        self._sources = sources
        self._planned: dict[str, DataFrame] = {}

    @classmethod
    def of_extracts(cls, spark: SparkSession, data_dir: str) -> Star:
        return cls(Extracts(spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODELS:
            return self._sources[name]
        if name not in self._planned:
            self._planned[name] = MODELS[name].build(self)
        return self._planned[name]

    def __iter__(self) -> Iterator[str]:
        return iter([*self._sources, *MODELS])

    def __len__(self) -> int:
        return len(self._sources) + len(MODELS)


def publish_star(
    star: Star, output_folder: Folder, dimension_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Export the fact table, partitioned by `order_year`, and the given dimensions as plain Parquet for analysts."""
    fact_df = build_sales_fact(
        star["salesorderdetail"],
        star["salesorderheader"],
        [year("orderdate").alias("order_year")],
    )
    outputs = {
        "fct_sales": (fact_df, ["order_year"]),
        **{name: (star[name], None) for name in dimension_names},
    }

    def write_table(name: str) -> tuple[str, DataFrame]:
        df, partition_by = outputs[name]
        return name, write_and_reload(df, output_folder / name, partition_by)

    return dict(run_concurrently(fact_df.sparkSession, write_table, outputs))
