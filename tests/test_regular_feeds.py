"""Tests for how records from regular CSV feeds are partitioned during ingestion into a raw table."""

from pyspark.sql.functions import spark_partition_id

from starmill.ingest import loader
from starmill.ingest.specs import TableSpec
from starmill.operators.merge import current_records
from starmill.sources.csv_blocks import CsvFormat
from starmill.sources.csv_regular import scan_regular
from starmill.sources.csv_scan import SOURCE_COLUMN
from tests.support import assert_same_rows, get_executed_plan, write_files


def test_scan_adds_source_file_name_without_shuffle_or_sort(lake, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_files(lake.root / "in", {"a.csv": "k\n1\n2\n", "b.csv": "k\n3\n"})
    records_df = scan_regular(lake.files("in"), ["k"], CsvFormat())
    plan = get_executed_plan(records_df)
    assert "Exchange hashpartitioning" not in plan and "Sort" not in plan
    assert_same_rows(
        records_df.select(f"{SOURCE_COLUMN}.name", "k"),
        [("a.csv", "1"), ("a.csv", "2"), ("b.csv", "3")],
    )


def test_large_file_is_deduplicated_in_parallel_keeping_last_record_per_key(
    lake, warehouse, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    partition_sizes = []

    def spy_current_records(records, keys, order):
        partition_sizes.extend(
            row["count"]
            for row in records.groupBy(spark_partition_id()).count().collect()
        )
        return current_records(records, keys, order)

    monkeypatch.setattr(loader, "current_records", spy_current_records)
    monkeypatch.setattr(loader, "_MOST_BYTES_SORTED_WHOLE", 1000)
    write_files(
        lake.root / "in",
        {"a.csv": "k,v\n" + "".join(f"{i % 3},{i}\n" for i in range(3000))},
    )
    spec = TableSpec("t", "in", ["k"], regular=True)
    table = loader.get_raw_table(warehouse, spec)
    loader.merge_files(table, loader.to_load_set(lake.files("in")), spec)
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 600
    assert_same_rows(table.read(), [("0", "2997"), ("1", "2998"), ("2", "2999")])
