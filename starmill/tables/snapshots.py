"""Full table snapshots, stored as plain Parquet under `root/YYYYMMDD/NAME` so that any reader can open them."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starmill.operators.columns import union_by_name
from starmill.runtime import locate
from starmill.storage import Folder

# Holds the snapshot's schema. It is written last, so it also serves as the completion marker.
_SCHEMA_FILE = "_columns.ddl"
_UNUSED = "_unused"


class Snapshots:
    """Reads and writes dated table snapshots under a root folder."""

    def __init__(self, spark: SparkSession, root: Folder | str):
        self.spark, self.root = spark, locate(spark, root)

    def export(self, name: str, df: DataFrame, day: str) -> None:
        """Write `df` as the snapshot for `day`. An existing snapshot is moved aside after the new one is written."""
        final_path = _folder(name, day)
        staging_path = f"{_UNUSED}/{day}-{name}-{uuid.uuid4().hex}"
        df.write.parquet(str(self.root / staging_path))
        if self.root.exists(final_path):
            self.root.publish(final_path, f"{staging_path}-replaced")
        self.root.publish(staging_path, final_path)
        self.root.write_bytes(
            f"{final_path}/{_SCHEMA_FILE}", df.schema.toNullable().toDDL().encode()
        )

    def exists(self, name: str, day: str) -> bool:
        return self.root.exists(f"{_folder(name, day)}/{_SCHEMA_FILE}")

    def days(self, name: str) -> list[str]:
        """Return the table's snapshot dates in ascending order."""
        return [
            day
            for day in self.root.subfolders()
            if _is_date_key(day) and self.exists(name, day)
        ]

    def newest(self, name: str, as_of: str) -> str:
        """Return the table's latest snapshot date on or before `as_of`."""
        days = [
            day for day in self.days(name) if _folder(name, day) <= _folder(name, as_of)
        ]
        if not days:
            raise FileNotFoundError(
                f"{self.root} holds no snapshot of {name} from {as_of} or earlier"
            )
        return days[-1]

    def read(self, name: str, day: str) -> DataFrame:
        if not self.exists(name, day):
            raise FileNotFoundError(
                f"{self.root} holds no snapshot of {name} from {day}"
            )
        folder = self.root / _folder(name, day)
        return self.spark.read.schema(
            StructType.fromDDL(folder.read_bytes(_SCHEMA_FILE).decode())
        ).parquet(str(folder))

    def read_all(self, name: str) -> DataFrame:
        """Union all snapshots of the table with a `snapshot_date` column. Filtering on it prunes the other dates."""
        days = self.days(name)
        if not days:
            raise FileNotFoundError(f"{self.root} holds no snapshot of {name}")
        return union_by_name(
            [
                self.read(name, day).select(lit(day).alias("snapshot_date"), "*")
                for day in days
            ]
        )

    def stale_folders(self) -> list[Folder]:
        """List replaced snapshots and incomplete staging folders. They are safe to delete when no export is running."""
        return [self.root / _UNUSED / name for name in self.root.subfolders(_UNUSED)]


def _is_date_key(text: str) -> bool:
    return bool(re.fullmatch("[0-9]{8}", text))


def _folder(name: str, day: str) -> str:
    if not _is_date_key(day):
        raise ValueError(f"a snapshot day is written YYYYMMDD, not {day!r}")
    return f"{day}/{name}"
