"""Build, materialize and test the sales star schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmill.marts.sales import denormalize_fact
from starmill.marts.star import MARTS_SCHEMA, MODELS, Star
from starmill.operators.columns import union_by_name
from starmill.quality.checks import CheckResult, run_checks
from starmill.runtime import run_concurrently
from starmill.sources.extracts import Sources
from starmill.tables.warehouse import Warehouse

_WIDE_TABLE = "obt_sales"


class BuildResult(NamedTuple):
    """The tables materialized by a build and their data quality test results."""

    tables: dict[str, DataFrame]
    checks: list[CheckResult]

    @property
    def passed(self) -> bool:
        return all(check.passed for check in self.checks)

    def summary(self) -> DataFrame:
        """Return each table's row count, column count, total revenue (if applicable) and failed test count."""
        failure_counts = Counter(
            check.model for check in self.checks if not check.passed
        )
        summaries = [
            df.selectExpr(
                f"'{name}' AS model",
                "count(*) AS row_count",
                f"{len(df.columns)} AS column_count",
                f"cast({'sum(revenue)' if 'revenue' in df.columns else 'NULL'} AS decimal(38,4)) AS revenue",
                f"{failure_counts[name]}L AS failed_tests",
            )
            for name, df in self.tables.items()
        ]
        return union_by_name(summaries)


def build_star(
    warehouse: Warehouse, sources: Sources, models: Iterable[str] | None = None
) -> BuildResult:
    """Rebuild the selected models (all by default) in the marts schema and test the materialized tables.

    The dimension and fact tables are independent and built concurrently. The wide table is then built from
    the materialized tables, with any missing dependencies built first. Test failures do not abort the build.
    """
    selected_models = list(models or MODELS)
    unknown_models = [name for name in selected_models if name not in MODELS]
    if unknown_models:
        raise KeyError(f"unknown models {unknown_models}; there are {list(MODELS)}")
    tables = {name: warehouse.table(MARTS_SCHEMA, name) for name in MODELS}
    base_models = [name for name in MODELS if name != _WIDE_TABLE]
    models_to_build = [
        name
        for name in base_models
        if name in selected_models
        or (_WIDE_TABLE in selected_models and not tables[name].exists())
    ]
    star = Star(sources)
    run_concurrently(
        warehouse.spark, lambda name: tables[name].replace(star[name]), models_to_build
    )
    if _WIDE_TABLE in selected_models:
        tables[_WIDE_TABLE].replace(
            denormalize_fact({name: tables[name].read() for name in base_models})
        )
        models_to_build.append(_WIDE_TABLE)
    built_dfs = {name: tables[name].read() for name in models_to_build}
    return BuildResult(
        built_dfs,
        run_checks(built_dfs, {name: MODELS[name].tests for name in built_dfs}),
    )
