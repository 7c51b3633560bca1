"""Column-level data quality tests, declared per model and run in a single pass over each model."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, array_compact, count, explode, expr, when

from starmill.functions.names import column, quoted
from starmill.runtime import run_concurrently

logger = logging.getLogger(__name__)

NOT_NULL, UNIQUE = "not_null", "unique"
RESULT_SCHEMA = (
    "model string, column_name string, test string, failures bigint, passed boolean"
)


@dataclass(frozen=True)
class ColumnTests:
    """A model's column tests. Each column in `keys` is tested for both nulls and duplicates."""

    keys: Sequence[str] = ()
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()

    def listed(self) -> list[tuple[str, str]]:
        """Return each distinct test as a (column name, test type) pair."""
        not_null_tests = [(name, NOT_NULL) for name in (*self.keys, *self.not_null)]
        return list(
            dict.fromkeys(
                not_null_tests + [(name, UNIQUE) for name in (*self.keys, *self.unique)]
            )
        )


class CheckResult(NamedTuple):
    """The result of one test. `failures` counts rows for `not_null` and distinct duplicated values for `unique`."""

    model: str
    column_name: str
    test: str
    failures: int
    passed: bool


def find_null_failures(
    df: DataFrame, not_null_columns: Sequence[str], shown: Sequence[str]
) -> DataFrame:
    """Return one row per null in `not_null_columns`, with its `column_name` and the source row's `shown` columns."""
    any_null = " OR ".join(f"{quoted(name)} IS NULL" for name in not_null_columns)
    null_columns = array_compact(
        array(*(when(column(name).isNull(), name) for name in not_null_columns))
    )
    return df.where(any_null).select(
        explode(null_columns).alias("column_name"), *map(quoted, shown)
    )


def find_duplicate_values(df: DataFrame, column_name: str) -> DataFrame:
    """Return a column's duplicated non-null values, with their counts in `n_records`."""
    value_counts = (
        df.where(column(column_name).isNotNull())
        .groupBy(column(column_name))
        .agg(count("*").alias("n_records"))
    )
    return value_counts.where("n_records > 1")


def run_checks(
    models: Mapping[str, DataFrame], tests_by_model: Mapping[str, ColumnTests]
) -> list[CheckResult]:
    """Run every declared test, log the failures and the overall status, and return all results.

    Each model is scanned once and its tests share one shuffle. A `not_null` test adds only null rows to the shuffle.
    """
    tests = [
        (model, name, test_type)
        for model, model_tests in tests_by_model.items()
        for name, test_type in model_tests.listed()
    ]
    failure_counts = _count_failures(models, tests) if tests else {}
    results = [
        CheckResult(
            *test, failure_counts.get(index, 0), passed=not failure_counts.get(index)
        )
        for index, test in enumerate(tests)
    ]
    failed_results = [result for result in results if not result.passed]
    for result in failed_results:
        logger.warning(
            "%s.%s fails %s %d times",
            result.model,
            result.column_name,
            result.test,
            result.failures,
        )
    level, status = (
        (logging.WARNING, "FAIL") if failed_results else (logging.INFO, "PASS")
    )
    logger.log(
        level, "%s: %d of %d tests failed", status, len(failed_results), len(results)
    )
    return results


def _count_failures(
    models: Mapping[str, DataFrame], tests: Sequence[tuple[str, str, str]]
) -> dict[int, int]:
    """Return failure counts by index in `tests`, unpivoting each row into its nulls and its values that must be unique.

    Each model runs as a separate job. With a union, adaptive query execution splits the cores across models, so the
    largest models get only a few tasks, each of which sorts and counts several times as many rows in memory.
    """
    stack_args_by_model = defaultdict(list)
    for index, (model, name, test_type) in enumerate(tests):
        is_null = f"{quoted(name)} IS NULL"
        test_exprs = (
            f"NOT {is_null}, string({quoted(name)})"
            if test_type == UNIQUE
            else f"{is_null}, string(NULL)"
        )
        stack_args_by_model[model].append(f"{index}, {test_exprs}")

    def count_model_failures(model: str) -> list[Row]:
        stack_args = stack_args_by_model[model]
        unpivoted_df = models[model].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (test, suspect, value)"
        )
        value_counts = unpivoted_df.where("suspect").groupBy("test", "value").count()
        return (
            value_counts.groupBy("test")
            .agg(expr("sum(if(value IS NULL, count, int(count > 1)))"))
            .collect()
        )

    spark = models[next(iter(stack_args_by_model))].sparkSession
    return dict(
        chain.from_iterable(
            run_concurrently(spark, count_model_failures, stack_args_by_model)
        )
    )
