"""Tables stored under `root/SCHEMA/NAME` and queryable in SQL as `SCHEMA.NAME`."""

from __future__ import annotations

import hashlib
import re
import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from starmill.functions.names import quoted
from starmill.runtime import locate, create_scratch_folder, create_small_dataframe
from starmill.storage import Folder
from starmill.tables.table import PARTITION_COLUMN, Table, TableVersion

_VIEW_SUFFIX = ".view.sql"
_FILES_PROPERTY = "starmill.files"
_CATALOG_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)


class Warehouse:
    """A folder of schemas. The files are the source of truth; the Spark catalog only references them."""

    def __init__(self, spark: SparkSession, root: Folder | str):
        self.spark, self.root = spark, locate(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, schema: str, name: str) -> CatalogTable:
        return CatalogTable(
            self, _validate_identifier(schema), _validate_identifier(name)
        )

    def store(self, schema: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        table = self.table(schema, name)
        table.replace(df)
        return table.read()

    def tables(self, schema: str | None = None) -> list[CatalogTable]:
        """List the tables in `schema`, or in all schemas if none is given."""
        schemas = [schema] if schema else self.root.subfolders()
        candidates = (
            CatalogTable(self, schema, name)
            for schema in schemas
            for name in self.root.subfolders(schema)
        )
        return [table for table in candidates if table.exists()]

    def describe(self, schema: str | None = None) -> DataFrame:
        """Return one row per table column, with its position, name and data type."""
        columns = [
            (
                table.schema_name,
                table.name,
                position,
                field.name,
                field.dataType.simpleString(),
            )
            for table in self.tables(schema)
            for position, field in enumerate(table.version().schema, 1)
        ]
        schema_ddl = "schema_name string, table_name string, position int, column_name string, data_type string"
        return create_small_dataframe(self.spark, columns, schema_ddl)

    def create_schema(self, schema: str) -> None:
        with _CATALOG_LOCKS[schema]:
            if not self.spark.catalog.databaseExists(_validate_identifier(schema)):
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {_quote_location(self.root / schema)}"
                )

    def create_view(self, schema: str, name: str, query: str) -> None:
        """Create or replace a view. It reads the current version of its tables each time it is queried."""
        self._register_view(schema, name, query)
        self.root.write_bytes(f"{schema}/{name}{_VIEW_SUFFIX}", query.encode())

    def attach(self) -> None:
        """Register all stored tables and views in a session whose catalog does not have them yet."""
        for table in self.tables():
            table.register()
        files = [
            (child, schema)
            for schema in self.root.subfolders()
            for child in self.root.children(schema)
        ]
        for file, schema in sorted(files, key=lambda entry: entry[0].mtime_ns or 0):
            if file.base_name.endswith(_VIEW_SUFFIX):
                query = self.root.read_bytes(f"{schema}/{file.base_name}").decode()
                self._register_view(
                    schema, file.base_name.removesuffix(_VIEW_SUFFIX), query
                )

    def _register_view(self, schema: str, name: str, query: str) -> None:
        self.create_schema(schema)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(schema)}.{quoted(_validate_identifier(name))} AS {query}"
        )


class CatalogTable(Table):
    """A table whose Spark catalog entry is kept in sync with its current version."""

    def __init__(self, warehouse: Warehouse, schema_name: str, name: str):
        super().__init__(warehouse.spark, warehouse.root / schema_name / name)
        self.warehouse = warehouse
        self.schema_name = schema_name
        self.name = name

    def register(self) -> None:
        """Register the current version in the Spark catalog, hiding internal columns.

        The catalog entry is a view that switches atomically between two external tables, so readers never see a
        missing or partially populated table.
        """
        version = self.version()
        sql = self.spark.sql
        catalog = self.spark.catalog
        name = self._sql_name()
        self.warehouse.create_schema(self.schema_name)
        with _CATALOG_LOCKS[name]:
            current_marker = None
            if catalog.tableExists(name) and not (
                current_marker := self._shown_files()
            ):
                raise ValueError(
                    f"the catalog already has {name} as another view or managed table"
                )
            # The view's marker records which external table it reads and a hash of that table's paths and schema.
            fingerprint = hashlib.sha256(
                repr((self.folder.uri, version.columns, version.parts)).encode()
            ).hexdigest()
            if current_marker and current_marker.endswith(f":{fingerprint}"):
                catalog.refreshTable(self._sql_name(f"__files_{current_marker[0]}"))
                return
            next_slot = "b" if current_marker and current_marker[0] == "a" else "a"
            external_table = self._sql_name(f"__files_{next_slot}")
            self._create_external(external_table, version)
            query = f"SELECT {', '.join(map(quoted, version.schema.names))} FROM {external_table}"
            properties_clause = (
                f"TBLPROPERTIES ('{_FILES_PROPERTY}' = '{next_slot}:{fingerprint}')"
            )
            if current_marker:
                sql(f"ALTER VIEW {name} AS {query}")
                sql(f"ALTER VIEW {name} SET {properties_clause}")
            else:
                sql(f"CREATE VIEW {name} {properties_clause} AS {query}")

    def _sql_name(self, suffix: str = "") -> str:
        return f"{quoted(self.schema_name)}.{quoted(self.name + suffix)}"

    def _shown_files(self) -> str | None:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._sql_name()}").collect()
        ).get(_FILES_PROPERTY)

    def _create_external(self, name: str, version: TableVersion) -> None:
        sql, catalog = self.spark.sql, self.spark.catalog
        if catalog.tableExists(name):
            # Dropping an external table keeps its files; dropping a managed table would delete them.
            if catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"the catalog already has {name} as a view or managed table"
                )
            sql(f"DROP TABLE {name}")
        columns = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}"
            for field in version.schema
        )
        locations = {
            part_id: f"LOCATION {_quote_location(self.folder / folder)}"
            for part_id, folder in version.parts.items()
        }
        create_sql = f"CREATE TABLE {name} ({columns}) USING parquet"
        if not version.partition:
            sql(f"{create_sql} OPTIONS (recursiveFileLookup true) {locations['0']}")
            return
        sql(
            f"{create_sql} PARTITIONED BY ({PARTITION_COLUMN} int) LOCATION {_quote_location(self.folder)}"
        )
        if partition_specs := " ".join(
            f"PARTITION ({PARTITION_COLUMN} = {part_id}) {location}"
            for part_id, location in locations.items()
        ):
            sql(f"ALTER TABLE {name} ADD {partition_specs}")

    def _switch(self, current: TableVersion, **changes) -> None:
        super()._switch(current, **changes)
        self.register()


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is no valid schema or table name")
    return name


def _quote_location(folder: Folder) -> str:
    return "'" + folder.uri.replace("\\", "\\\\").replace("'", "\\'") + "'"
