"""Seeds: CSV extracts of the source system, loaded into tables with declared types."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.operators.columns import cast_to_schema
from starmill.runtime import locate, parse_schema, run_concurrently
from starmill.sources.csv_blocks import CsvFormat
from starmill.sources.csv_headers import count_headings
from starmill.sources.csv_regular import scan_regular
from starmill.sources.csv_scan import scan_csv
from starmill.sources.errors import surfacing_bad_files
from starmill.sources.extracts import SCHEMAS
from starmill.sources.listing import list_tree, make_subtree_filter
from starmill.storage import Folder
from starmill.tables.warehouse import Warehouse


class Seed(NamedTuple):
    """A seed definition: its target warehouse schema and its column names and types.

    If `regular` is set (see `sources.csv_regular`), its files are read with Spark's built-in CSV reader.
    """

    schema: str
    columns: str
    regular: bool = False


_SEEDS_BY_SCHEMA = {
    "sales": (
        "salesorderdetail",
        "salesorderheader",
        "salescustomer",
        "store",
        "creditcard",
    ),
    "production": ("product",),
    "person": ("address", "person"),
    "lookups": ("code_lists",),
}
SEEDS = {
    name: Seed(schema, SCHEMAS[name], regular=True)
    for schema, names in _SEEDS_BY_SCHEMA.items()
    for name in names
}


def read_seed(
    spark: SparkSession,
    folder: Folder | str,
    name: str,
    schema: StructType,
    regular: bool = False,
) -> DataFrame:
    """Read `folder/NAME.csv` (a file or a directory of files) and cast it to `schema`, matching columns by name.

    Empty fields become null. The job fails if a file is missing a declared column or a value cannot be cast.
    """
    seed_path = f"{name}.csv"
    files = list_tree(
        spark, locate(spark, folder), depth=2, keep=make_subtree_filter(seed_path)
    ).files("*.csv", "*.csv.gz")
    if not count_headings(files, CsvFormat(), ["path"], required=schema.names):
        raise FileNotFoundError(f"{folder} has no {seed_path} with a header")
    scan = scan_regular if regular else scan_csv
    return cast_to_schema(scan(files, schema.names, CsvFormat(), carry=[]), schema)


def load_seeds(
    warehouse: Warehouse, folder: Folder | str, seeds: Mapping[str, Seed] = SEEDS
) -> dict[str, DataFrame]:
    """Overwrite each seed table with its extract in `folder` and return the stored tables."""

    def load_seed(name: str) -> tuple[str, DataFrame]:
        seed_df = read_seed(
            warehouse.spark,
            folder,
            name,
            parse_schema(seeds[name].columns),
            seeds[name].regular,
        )
        with surfacing_bad_files():
            return name, warehouse.store(seeds[name].schema, name, seed_df)

    return dict(run_concurrently(warehouse.spark, load_seed, seeds))


def get_stored_seeds(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the seed tables that exist in the warehouse, keyed by name."""
    tables = {name: warehouse.table(seed.schema, name) for name, seed in SEEDS.items()}
    return {name: table.read() for name, table in tables.items() if table.exists()}
