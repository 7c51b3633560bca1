"""A Parquet table with atomic commits.

Parquet cannot be overwritten while it is being read, and a failed overwrite loses the data. Each change is therefore
written to a new folder and committed by replacing a small pointer file. No version history is kept.
A table supports only one writer at a time; this is not enforced.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructType

from starmill.operators.columns import align_columns
from starmill.runtime import parse_schema, create_small_dataframe
from starmill.storage import Folder

PARTITION_COLUMN = "_part"
MAX_PARTITIONS = 4096
# Optional string column in which loaders record each row's source. It is stored but excluded from the table schema.
ORIGIN_COLUMN = "_origin"

_DATA_DIR_PREFIX = "data-"
_POINTER_FILE = "_current.json"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table. `properties` holds writer-defined values, such as load progress."""

    number: int
    columns: dict
    parts: dict[str, str]
    partition: str | None
    properties: dict

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


_EMPTY_VERSION = TableVersion(0, StructType().jsonValue(), {}, None, {})


class Table:
    """A table stored in `folder`, which need not exist yet.

    A table may have a `partition`: a SQL expression that derives an integer from the key columns. Rows are
    partitioned by its value, so a merge rewrites only the affected partitions.
    """

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark, self.folder = spark, folder

    def version(self) -> TableVersion:
        """Return the current version. Its number is 0 until the first write."""
        return (
            TableVersion(**json.loads(self.folder.read_bytes(_POINTER_FILE)))
            if self.exists()
            else _EMPTY_VERSION
        )

    def exists(self) -> bool:
        return self.folder.exists(_POINTER_FILE)

    def read(
        self, partition_ids: Iterable[str] | None = None, with_origin: bool = False
    ) -> DataFrame:
        """Read the current version, optionally limited to some partitions. Later commits do not affect the result."""
        version = self._stored_version()
        selected_ids = (
            version.parts
            if partition_ids is None
            else [part_id for part_id in partition_ids if part_id in version.parts]
        )
        schema = (
            version.schema.add(ORIGIN_COLUMN, StringType())
            if with_origin
            else version.schema
        )
        paths = [str(self.folder / version.parts[part_id]) for part_id in selected_ids]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read_as(self, schema_ddl: str) -> DataFrame:
        """Read the table aligned to `schema_ddl`, with nulls for missing columns. A missing table yields no rows."""
        if not self.exists():
            return create_small_dataframe(self.spark, [], schema_ddl)
        return align_columns(self.read(with_origin=True), parse_schema(schema_ddl))

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the partition IDs that the keys of `rows` map to, existing or not (at most `MAX_PARTITIONS`)."""
        if not (partition := self.version().partition):
            return ["0"]
        return [
            str(part_id)
            for (part_id,) in rows.select(_compute_partition_id(partition))
            .distinct()
            .collect()
        ]

    def replace(
        self,
        rows: DataFrame,
        partition: str | None = None,
        properties: Mapping | None = None,
    ) -> None:
        """Overwrite the table with `rows`. Existing properties are discarded because they describe the old data."""
        changes = {
            "parts": self._write(rows, partition),
            "partition": partition,
            "properties": dict(properties or {}),
        }
        self._switch(self.version(), columns=_serialize_schema(rows.schema), **changes)

    def replace_parts(
        self,
        partition_ids: Collection[str],
        rows: DataFrame,
        properties: Mapping | None = None,
    ) -> None:
        """Overwrite the given partitions with `rows`. Newly added columns read as null in the other partitions."""
        current = self.version()
        retained = {
            part_id: folder
            for part_id, folder in current.parts.items()
            if part_id not in partition_ids
        }
        written = self._write(rows, current.partition)
        if retained.keys() & written.keys():
            raise ValueError(
                f"rows fell outside the parts being replaced; is {current.partition} made of keys only?"
            )
        merged_properties = {**current.properties, **(properties or {})}
        self._switch(
            current,
            columns=_serialize_schema(rows.schema),
            parts=retained | written,
            properties=merged_properties,
        )

    def append(self, rows: DataFrame, properties: Mapping | None = None) -> None:
        """Append `rows` in a new subfolder, creating the table if needed. The cost is independent of table size."""
        current = self.version()
        if not current.number:
            self.replace(rows, properties=properties)
            return
        if current.partition:
            raise ValueError(
                f"{self.folder} is partitioned by key; merge into it instead"
            )
        if current.schema.simpleString() != rows.schema.simpleString():
            raise ValueError(
                f"cannot append {rows.schema.simpleString()} to {current.schema.simpleString()}"
            )
        rows.write.parquet(
            str(self.folder / self._clear_next_append(current)), mode="append"
        )
        self._switch(current, properties={**current.properties, **(properties or {})})

    def compact(self) -> None:
        """Rewrite the table into reasonably sized files. Run this after many small appends."""
        current = self._stored_version()
        if not current.partition:
            self._clear_next_append(current)
        self.replace(
            self.read(with_origin=True).hint("rebalance"),
            current.partition,
            current.properties,
        )

    def note(self, properties: Mapping) -> None:
        """Update the table properties without changing the data."""
        current = self._stored_version()
        self._switch(current, properties={**current.properties, **properties})

    def new_folder(self) -> str:
        """Generate a unique data folder name. The folder counts as in use while a table property references it."""
        return f"{_DATA_DIR_PREFIX}{uuid.uuid4().hex}"

    def stale_folders(self) -> list[Folder]:
        """List unreferenced data folders. They are safe to delete when there are no active readers or writers."""
        version, stale = self.version(), []
        referenced = {*version.parts.values(), *map(str, version.properties.values())}
        for data_dir in (
            name
            for name in self.folder.subfolders()
            if name.startswith(_DATA_DIR_PREFIX) and name not in referenced
        ):
            subdirs = {
                f"{data_dir}/{subdir}" for subdir in self.folder.subfolders(data_dir)
            }
            stale += (
                sorted(subdirs - referenced) if subdirs & referenced else [data_dir]
            )
        return [self.folder / name for name in stale]

    def _stored_version(self) -> TableVersion:
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table is stored in {self.folder}")
        return version

    def _clear_next_append(self, version: TableVersion) -> str:
        """Return the next append's folder, moving aside any uncommitted append, whose rows a retry will rewrite."""
        append_dir = f"{version.parts['0']}/append-{version.number}"
        if self.folder.exists(append_dir):
            self.folder.publish(append_dir, self.new_folder())
        return append_dir

    def _write(self, rows: DataFrame, partition: str | None) -> dict[str, str]:
        data_dir = self.new_folder()
        if not partition:
            rows.write.parquet(str(self.folder / data_dir))
            return {"0": data_dir}
        if PARTITION_COLUMN in map(str.lower, rows.columns):
            raise ValueError(
                f"a partitioned table cannot have a column named {PARTITION_COLUMN}"
            )
        partitioned_df = rows.withColumn(
            PARTITION_COLUMN, _compute_partition_id(partition)
        ).hint("rebalance", PARTITION_COLUMN)
        partitioned_df.write.partitionBy(PARTITION_COLUMN).parquet(
            str(self.folder / data_dir)
        )
        return {
            subdir.removeprefix(f"{PARTITION_COLUMN}="): f"{data_dir}/{subdir}"
            for subdir in self.folder.subfolders(data_dir)
        }

    def _switch(self, current: TableVersion, **changes) -> None:
        new_version = replace(current, number=current.number + 1, **changes)
        self.folder.write_bytes(_POINTER_FILE, json.dumps(asdict(new_version)).encode())


def build_range_partition_expr(
    rows: DataFrame, key_expr: str, num_partitions: int
) -> str:
    """Build a partition expression splitting an integer key into about `num_partitions` ranges, ignoring outliers."""
    low, high = rows.selectExpr(
        f"percentile_approx({key_expr}, array(0.01, 0.99), 1000)"
    ).first()[0] or (0, 0)
    return f"{key_expr} div {max((high - low) // num_partitions, 1)}"


def _serialize_schema(schema: StructType) -> dict:
    return (
        StructType([field for field in schema if field.name != ORIGIN_COLUMN])
        .toNullable()
        .jsonValue()
    )


def _compute_partition_id(partition: str) -> Column:
    return expr(f"coalesce(int(pmod({partition}, {MAX_PARTITIONS})), 0)")
