"""Tests for atomic table writes, merges, snapshots and SQL models."""

import logging
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
import pytest

from starmill.plans.recover import restore
from starmill.runtime import create_small_dataframe
from starmill.storage import Folder
from starmill.tables.logs import append_audited
from starmill.tables.merges import merge_increment, replace_into, upsert_into
from starmill.tables.models import SqlModel, materialize, run_sql
from starmill.tables.warehouse import Warehouse
from tests.support import assert_same_rows, read_files, collect_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "k bigint, v string")


@pytest.fixture
def table(warehouse):
    return warehouse.table("raw", "things")


def test_upsert_overwrites_with_nulls_and_keeps_unmatched_rows(spark, table, pairs):
    upsert_into(table, pairs((1, "a"), (2, "b")), ["k"])
    for _ in range(2):
        upsert_into(table, pairs((2, None), (3, "c")), ["k"])
        assert_same_rows(spark.table("raw.things"), [(1, "a"), (2, None), (3, "c")])


def test_upsert_supports_key_only_tables(table, pairs):
    upsert_into(table, pairs((1, "a")), ["v", "k"])
    upsert_into(table, pairs((1, "a"), (1, "b")), ["v", "k"])
    assert_same_rows(table.read(), [(1, "a"), (1, "b")])


@pytest.mark.parametrize("merge", [upsert_into, replace_into])
@pytest.mark.parametrize("keys", [[], ["absent"], ["K"]])
def test_merge_rejects_empty_or_unknown_keys(table, pairs, merge, keys):
    with pytest.raises(ValueError, match="key column"):
        merge(table, pairs((1, "a")), keys)
    assert not table.exists()


def test_failed_write_leaves_table_unchanged(spark, table, pairs):
    table.replace(pairs((1, "a")))
    failing_df = spark.range(0, 4, 1, 2).selectExpr(
        "id AS k", "if(id = 3, raise_error('made up'), 'new') AS v"
    )
    for write_fn in (
        table.replace,
        table.append,
        lambda df: upsert_into(table, df, ["k"]),
    ):
        with pytest.raises(Exception, match="made up"):
            write_fn(failing_df)
    assert (
        collect_rows(table.read())
        == collect_rows(spark.table("raw.things"))
        == [(1, "a")]
    )


def test_replace_into_matches_null_keys_and_is_idempotent(table, pairs):
    table.replace(pairs((1, "a"), (1, "b"), (None, "c"), (2, "d")))
    for _ in range(2):
        replace_into(table, pairs((1, "x"), (1, "x"), (None, "y")), ["k"])
        assert_same_rows(table.read(), [(1, "x"), (1, "x"), (None, "y"), (2, "d")])


def test_new_columns_are_added_or_ignored_with_a_warning(spark, table, pairs, caplog):
    upsert_into(table, pairs((1, "a"), (2, "b")), ["k"])
    extra_column_df = create_small_dataframe(
        spark, [("new", 2)], "`run time.min` string, k bigint"
    )
    with caplog.at_level(logging.WARNING):
        upsert_into(table, extra_column_df, ["k"])
    assert "run time.min" in caplog.text
    assert_same_rows(table.read(), [(1, "a"), (2, None)])
    upsert_into(table, extra_column_df, ["k"], add_columns=True)
    assert_same_rows(spark.table("raw.things"), [(1, "a", None), (2, None, "new")])
    with pytest.raises(ValueError, match="only by case"):
        upsert_into(table, pairs().toDF("k", "V"), ["k"], add_columns=True)


def test_partitioned_merge_rewrites_only_affected_partitions(spark, table, pairs):
    upsert_into(
        table,
        pairs((1, "a"), (11, "b"), (12, "c"), (-30, "d")),
        ["k"],
        partition="k div 10",
    )
    before = table.version().parts
    upsert_into(
        table,
        create_small_dataframe(spark, [(11, "x"), (25, "y")], "k bigint, w string"),
        ["k"],
        add_columns=True,
    )
    after = table.version().parts
    assert {
        partition for partition in after if after[partition] != before.get(partition)
    } == {"1", "2"}
    expected = [
        (1, "a", None),
        (11, None, "x"),
        (12, "c", None),
        (25, None, "y"),
        (-30, "d", None),
    ]
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.sql("SELECT * FROM raw.things"), expected)
    assert [folder.uri for folder in table.stale_folders()] == [
        (table.folder / before["1"]).uri
    ]


def test_incremental_merge_loads_only_rows_after_watermark(spark, warehouse):
    def run_merge(*rows):
        table = Warehouse(spark, warehouse.root).table("marts", "growing")
        merge_increment(
            table,
            create_small_dataframe(spark, rows, "k bigint, v string, at int"),
            ["k"],
            "at",
        )
        return table

    assert run_merge().read().count() == 0
    before = run_merge((1, "old", 5), (1, "older", 4), (2, "kept", 9)).version().parts
    table = run_merge((1, None, 10), (2, "not after the mark", 9), (3, "new", 100))
    assert_same_rows(table.read(), [(1, None, 10), (2, "kept", 9), (3, "new", 100)])
    assert [
        partition
        for partition, folder in table.version().parts.items()
        if folder == before.get(partition)
    ] == ["2"]
    assert table.version() == run_merge((3, "new", 100)).version()


def test_append_audited_assigns_consecutive_ids_and_reports_rejected_rows(table, pairs):
    def append_batch(df, day):
        return append_audited(
            table,
            df,
            columns=["id", "v", "created_at"],
            order=["k"],
            now=datetime(2025, 3, day),
            required=["v"],
        )

    assert append_batch(pairs(), 1)[:2] == (0, 0)
    report = append_batch(pairs((3, ""), (2, None), (1, "a")), 1)
    assert (report.appended, report.refused, collect_rows(report.refused_rows)) == (
        2,
        1,
        [(2, None)],
    )
    table.compact()
    assert len(table.version().parts) == 1
    files_before = read_files(table.folder / table.version().parts["0"])
    append_batch(pairs((0, "a")), 2)
    assert (
        files_before.items()
        <= read_files(table.folder / table.version().parts["0"]).items()
    )
    assert_same_rows(
        table.read(),
        [
            (1, "a", datetime(2025, 3, 1)),
            (2, "", datetime(2025, 3, 1)),
            (3, "a", datetime(2025, 3, 2)),
        ],
    )
    with pytest.raises(ValueError, match="cannot append"):
        table.append(pairs((1, "a")))


def test_append_preserves_catalog_schema_and_retains_no_history(
    spark, table, pairs, monkeypatch
):
    for key in range(3):
        table.append(pairs((key, "a")))
        assert_same_rows(
            spark.table("raw.things"),
            [(appended_key, "a") for appended_key in range(key + 1)],
        )
    assert len(table.folder.children()) == 2 and len(table.version().parts) == 1
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(table, "_switch", None)
        table.append(pairs((3, "b")))
    table.append(pairs((3, "b")))
    assert spark.table("raw.things").count() == 4 and len(table.stale_folders()) == 1


@pytest.mark.parametrize("can_rename", [True, False], ids=["disk", "object_store"])
def test_snapshot_is_plain_parquet_and_overwrites_only_same_date(
    spark, lake, pairs, monkeypatch, can_rename
):
    monkeypatch.setattr(Folder, "can_rename", can_rename)
    for day, value in [("20250101", "a"), ("20250102", "b"), ("20250102", "c")]:
        lake.snapshots.export("things", pairs((1, value)), day)
    assert_same_rows(
        lake.snapshots.read_all("things"), [("20250101", 1, "a"), ("20250102", 1, "c")]
    )
    folder = f"{lake.snapshots.root.path}/20250102/things"
    assert (
        collect_rows(spark.read.parquet(folder))
        == collect_rows(pq.read_table(folder))
        == [(1, "c")]
    )
    assert duckdb.sql(f"FROM '{folder}/**/*.parquet'").fetchall() == [(1, "c")]
    assert len(lake.snapshots.stale_folders()) >= 1
    with pytest.raises(ValueError, match="YYYYMMDD"):
        lake.snapshots.export("things", pairs(), "2025-01-01")


def test_restore_uses_latest_snapshot_on_or_before_cutoff(spark, lake, table, pairs):
    upsert_into(table, pairs((1, "a"), (11, "b")), ["k"], partition="k div 10")
    upsert_into(
        table,
        create_small_dataframe(spark, [(11, "x")], "k bigint, w string"),
        ["k"],
        add_columns=True,
    )
    lake.snapshots.export("things", table.read(), "20250101")
    table.replace(pairs())
    lake.snapshots.export("things", table.read(), "20250301")
    assert (
        restore(lake.snapshots, "things", table, "20250228", "k div 10") == "20250101"
    )
    upsert_into(table, pairs((2, "c")), ["k"])
    assert_same_rows(
        spark.sql("SELECT * FROM raw.things"),
        [(1, "a", None), (11, None, "x"), (2, "c", None)],
    )
    with pytest.raises(FileNotFoundError, match="from 20241231 or earlier"):
        restore(lake.snapshots, "things", table, "20241231")


def test_view_reflects_table_updates_and_is_restored_on_attach(spark, warehouse, pairs):
    models = [
        SqlModel("base", "SELECT * FROM given", "table", " own "),
        SqlModel("filled", "SELECT k FROM own.base WHERE v IS NOT NULL"),
    ]
    for _ in range(2):
        materialize(warehouse, models, {"given": pairs((1, "a"), (2, None))})
    assert collect_rows(spark.table("main_models.filled")) == [(1,)]
    warehouse.store("own", "base", pairs((3, "c")))
    assert collect_rows(spark.table("main_models.filled")) == [(3,)]

    spark.sql("DROP VIEW main_models.filled")
    spark.sql("DROP VIEW own.base")
    Warehouse(spark, warehouse.root).attach()
    assert collect_rows(spark.table("main_models.filled")) == [(3,)]
    assert collect_rows(warehouse.describe()) == [
        ("own", "base", 1, "k", "bigint"),
        ("own", "base", 2, "v", "string"),
    ]


def test_store_does_not_drop_managed_table_with_same_name(spark, warehouse, pairs):
    pairs((1, "theirs")).write.saveAsTable("default.managed_elsewhere")
    with pytest.raises(ValueError, match="managed table"):
        warehouse.store("default", "managed_elsewhere", pairs())
    assert collect_rows(spark.table("default.managed_elsewhere")) == [(1, "theirs")]


def test_parameter_binding_prevents_sql_injection(spark, pairs):
    injection_payload = "x' OR '1' = '1"
    result_df = run_sql(
        spark,
        "WITH t AS (FROM given) SELECT k FROM t WHERE v = :v",
        {"given": pairs((1, "a"), (2, injection_payload))},
        {"v": injection_payload},
    )
    assert collect_rows(result_df) == [(2,)]
