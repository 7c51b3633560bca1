"""Predefined queries over the data lake and the extracts in `data_dir`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.functions import dates
from starmill.ingest.specs import TableSpec, load_specs
from starmill.landing.lake import DROP_ZONE, LOAD_ZONE, unpack_lake
from starmill.operators.columns import align_columns, union_by_name
from starmill.runtime import parse_schema, run_concurrently
from starmill.sources.csv_blocks import CsvFormat
from starmill.sources.csv_headers import check_files, build_header_catalog
from starmill.sources.csv_scan import SOURCE_COLUMN, Field, scan_csv
from starmill.sources.extracts import read_extract
from starmill.sources.inference import scan_inferred
from starmill.sources.sheets import select_columns

TILL_REPORTS = "downloads"
TILL_REPORT_FORMAT = CsvFormat(meta_records=1)

_YEARLY_FIGURES = "country string, year int, gdp double, population bigint, estimated boolean, published date"


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drop zone's tag files as unmodified strings, with each record's file name and record number."""
    return _read_manual_drop_records(
        spark, data_dir, "tags", ["userId", "movieId", "tag", "timestamp"]
    )


def csv_preamble_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drop zone's order exports, skipping the title line above each header."""
    column_names = [
        "id",
        "store_id",
        "customer",
        "status",
        "order_total",
        "tax_paid",
        "is_fulfilled",
        "order_date",
        "ordered_at",
    ]
    return _read_manual_drop_records(spark, data_dir, "raw_orders", column_names)


def csv_union_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the drop zone's movie files by name, aligning their differing columns to a single schema."""
    return _read_manual_drop_records(
        spark, data_dir, "movies", ["movieId", "year", "genres", "title", "director"]
    )


def csv_encoded_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read movie titles from the load zone's Japanese and UTF-8 feeds, using the encoding in each feed's spec."""
    specs = load_specs().chosen(["titles", "movies"])
    lake = unpack_lake(
        spark, data_dir, *(f"{LOAD_ZONE}/{spec.folder}" for spec in specs)
    )

    def read_feed(spec: TableSpec) -> DataFrame:
        files = lake.files(f"{LOAD_ZONE}/{spec.folder}", spec.filename_glob)
        return scan_csv(
            files, ["movieId", "title", "genres"], spec.format, carry=["path"]
        )

    records = union_by_name(run_concurrently(spark, read_feed, specs))
    return records.selectExpr(
        f"{SOURCE_COLUMN}.path AS file_path",
        f"{SOURCE_COLUMN}.record_no",
        "movieId AS movieid",
        "title",
        "genres",
    )


def csv_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header name in the configured feeds' drop zone files to its target table column."""
    lake = unpack_lake(spark, data_dir, DROP_ZONE)

    def build_feed_catalog(spec: TableSpec) -> DataFrame:
        return build_header_catalog(
            lake.files(f"{DROP_ZONE}/{spec.folder}", spec.filename_glob), spec.format
        )

    return union_by_name(
        run_concurrently(spark, build_feed_catalog, load_specs().values())
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the configured feeds' drop zone files, reporting record counts and the error for each bad file."""
    lake = unpack_lake(spark, data_dir, DROP_ZONE)

    def validate_feed(spec: TableSpec) -> DataFrame:
        return check_files(
            lake.files(f"{DROP_ZONE}/{spec.folder}", spec.filename_glob),
            spec.format,
            spec.keys,
        )

    return union_by_name(run_concurrently(spark, validate_feed, load_specs().values()))


def csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yearly country figures, which have no declared schema, inferring types from the values.

    The inferred types are then widened to a fixed schema, so consumers do not depend on which files have arrived.
    """
    figures = scan_inferred(
        unpack_lake(spark, data_dir, "series").files("series"), CsvFormat()
    )
    target_schema = parse_schema(_YEARLY_FIGURES)
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field in target_schema
        if field.name in figures.columns
    }
    return align_columns(figures.withColumns(casts), target_schema)


def select_by_header(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("addressline1", "addressid"),
) -> DataFrame:
    """Select the named columns from the address sheets, dropping padding rows."""
    return select_columns(unpack_lake(spark, data_dir, "sheets").files("sheets"), names)


def safe_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each till entry's date from its month and day fields. Invalid dates become null."""
    reports = unpack_lake(spark, data_dir, TILL_REPORTS).files(TILL_REPORTS)
    records = scan_csv(
        reports,
        ["month", "day"],
        TILL_REPORT_FORMAT,
        carry=["path"],
        allow_surplus=True,
    )
    entries = records.selectExpr(
        f"{SOURCE_COLUMN}.path AS file_path",
        f"{SOURCE_COLUMN}.record_no",
        "month",
        "day",
    )
    return entries.withColumn("entry_date", dates.safe_date("month", "day"))


def preview_table(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Return up to `num_rows` arbitrary orders, without a sort or a full scan."""
    orders = read_extract(spark, data_dir, "salesorderheader")
    return orders.select(
        "salesorderid", "orderdate", "status", "customerid", "totaldue"
    ).limit(num_rows)


def _read_manual_drop_records(
    spark: SparkSession, data_dir: str, feed: str, column_names: Sequence[str]
) -> DataFrame:
    spec = load_specs()[feed]
    folder = f"{DROP_ZONE}/{spec.folder}"
    fields = [Field(name.lower(), name) for name in column_names]
    records = scan_csv(
        unpack_lake(spark, data_dir, folder).files(folder, spec.filename_glob),
        fields,
        spec.format,
    )
    return records.selectExpr(
        f"{SOURCE_COLUMN}.name AS file_name",
        f"{SOURCE_COLUMN}.record_no",
        *(field.name for field in fields),
    )
