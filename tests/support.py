"""Helpers for building small test inputs and comparing results."""

import json
from pathlib import Path

import duckdb
import pytest

from starmill.sources.extracts import SCHEMAS


def collect_rows(table):
    """Return the rows of a DataFrame or an Arrow table as tuples, preserving order."""
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, ignoring order and comparing floats approximately."""

    def sort_rows(rows):
        def round_if_float(value):
            return float(f"{value:.9g}") if isinstance(value, float) else value

        return sorted(
            map(tuple, rows),
            key=lambda row: [(value is None, round_if_float(value)) for value in row],
        )

    actual_rows, expected_rows = (
        sort_rows(rows if isinstance(rows, list) else collect_rows(rows))
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame's column names, types and rows match DuckDB's result on the same tables."""
    actual = df.toArrow()
    expected = run_duckdb_query(data_dir, query)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(actual, expected)


def write_files(folder, files):
    """Write text or bytes at relative paths; a path that ends in `/` creates an empty folder."""
    for path, content in files.items():
        if path.endswith("/"):
            folder.make_folder(path)
        else:
            folder.write_bytes(
                path, content.encode() if isinstance(content, str) else content
            )


def read_files(folder):
    root = Path(folder.path)
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def make_batch_files(table, run_date, batch_id, parts, manifest=None):
    """Return the files of a landing batch for `NAMESPACE/TABLE`, generating a valid manifest unless one is given."""
    namespace, name = table.split("/")
    folder = f"landing/namespace={namespace}/table={name}/run_date={run_date}/batch_id={batch_id}"
    default_manifest = json.dumps(
        {
            "namespace": namespace,
            "table": name,
            "run_date": run_date,
            "batch_id": batch_id,
            "files": [],
        }
    )
    files = {f"{folder}/parts/{part}": content for part, content in parts.items()}
    return files | {
        f"{folder}/manifest.json": default_manifest if manifest is None else manifest
    }


def get_executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
