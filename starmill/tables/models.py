"""SQL queries over named tables, run ad hoc or materialized as tables or views."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starmill.tables.warehouse import Warehouse

DEFAULT_SCHEMA = "main_models"


@dataclass(frozen=True)
class SqlModel:
    """A named SELECT statement. A view may only reference objects stored in the warehouse."""

    name: str
    query: str
    materialized: Literal["table", "view"] = "view"
    schema: str | None = None

    def schema_name(self, default: str = DEFAULT_SCHEMA) -> str:
        """Return the target schema. A custom schema is trimmed and replaces `default` rather than being appended."""
        return (self.schema or "").strip() or default


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run `query` with `tables` registered as temp views. `:name` parameters are bound, never interpolated."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))


def materialize(
    warehouse: Warehouse,
    models: Iterable[SqlModel],
    sources: Mapping[str, DataFrame],
    default_schema: str = DEFAULT_SCHEMA,
) -> None:
    """Create or replace each model in its target schema, in the order given."""
    for model in models:
        schema = model.schema_name(default_schema)
        if model.materialized == "table":
            warehouse.table(schema, model.name).replace(
                run_sql(warehouse.spark, model.query, sources)
            )
        elif model.materialized == "view":
            warehouse.create_view(schema, model.name, model.query)
        else:
            raise ValueError(
                f"{model.name}: a model is a 'table' or a 'view', not {model.materialized!r}"
            )
