"""Run data quality tests on stored warehouse tables without rebuilding them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from starmill.operators.columns import require_columns
from starmill.quality.checks import CheckResult, ColumnTests, run_checks
from starmill.tables.warehouse import Warehouse


def check_stored_tables(
    warehouse: Warehouse,
    tests_by_table: Mapping[tuple[str, str], ColumnTests],
    table_names: Sequence[str] = (),
) -> list[CheckResult]:
    """Run the tests declared per (schema, table), limited to `table_names` if given.

    Results identify tables as `SCHEMA.TABLE`. A failing test does not stop the others, but a declared table or
    column that is missing from the warehouse raises an error.
    """
    if unknown_tables := set(table_names) - {name for _, name in tests_by_table}:
        raise KeyError(f"no tests are declared for {sorted(unknown_tables)}")
    tables, selected_tests = {}, {}
    for (schema, name), table_tests in tests_by_table.items():
        if name in table_names or not table_names:
            tables[f"{schema}.{name}"] = df = warehouse.table(schema, name).read()
            selected_tests[f"{schema}.{name}"] = table_tests
            require_columns(
                df,
                [column for column, _ in table_tests.listed()],
                f"tested columns of {name}",
            )
    return run_checks(tables, selected_tests)
