"""Spark runtime utilities: shared scratch storage, checkpointing, Python tasks and concurrent jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from itertools import batched
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starmill
from starmill.storage import Folder, ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
_ROWS_PER_BATCH = 2000
_SETUP_LOCK = threading.Lock()

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(starmill)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the form in which all jobs accept and store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def locate(spark: SparkSession, location: Folder | str) -> Folder:
    """Resolve `location` as Spark does, using the cluster's default file system if it has no URI scheme."""
    return Folder(
        location, spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    )


def get_shared_root(spark: SparkSession) -> Folder:
    """This application's folder under `spark.checkpoint.dir`, which outlives any executor.

    Only a local session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if current_dir and (
            not configured_dir
            or urlsplit(configured_dir).path.rstrip("/") in current_dir
        ):
            return Folder(current_dir)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        if not configured_dir:
            configured_dir = temp_dir = tempfile.mkdtemp(prefix="starmill-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(configured_dir)
        return Folder(sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Create an empty folder in shared storage. It is kept until exit because results may be read from it."""
    folder = ScratchFolder(get_shared_root(spark), label)
    atexit.register(folder.remove)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, preserving partitioning and order."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def write_and_reload(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write `rows` to a new folder as Parquet and read them back, so that Spark plans with accurate size statistics."""
    rows.write.parquet(str(folder), partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in a staging folder that is removed when the `with` block exits."""
    folder = ScratchFolder(get_shared_root(rows.sparkSession), "stage")
    try:
        yield write_and_reload(rows, folder / "rows")
    finally:
        folder.remove()


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL string such as `id bigint, name string` into a schema."""
    return StructType.fromDDL(ddl)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per configured table."""
    schema = parse_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_rows(
    rows: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Flat-map `func` over `rows` on the executors. Intended for rows that describe files, not for data records."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        for chunk in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def for_each_row(rows: DataFrame, func: Callable[[dict], object]) -> None:
    """Eagerly run `func` on each row on the executors. Tasks can run more than once, so `func` must be idempotent."""

    def process_row(row: dict) -> tuple:
        func(row)
        return ()

    map_rows(rows, process_row, parse_schema("done boolean")).collect()


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Submit one independent job per item, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
