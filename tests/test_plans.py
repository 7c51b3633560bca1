"""End-to-end tests for pipeline output, input validation and recovery. Failures are simulated."""

import gzip
import logging
from collections import ChainMap
from datetime import date, datetime

import pytest

from starmill.findings import get_findings
from starmill.ingest import loader
from starmill.ingest.loader import ingest_table
from starmill.ingest.quarantine import QUARANTINE_LOG, ingest_or_quarantine
from starmill.ingest.specs import TableSpec, load_specs, parse_specs
from starmill.landing import land
from starmill.landing.catalog import list_batches
from starmill.landing.land import BatchMetadata
from starmill.landing.promote import load_set
from starmill.marts.dimensions import build_calendar
from starmill.plans import flow
from starmill.plans.build import build_star
from starmill.plans.end_to_end import run_revenue_pipeline
from starmill.plans.flow import InvalidLandingError, run_flow, process_drop_folders
from starmill.plans.recover import recover_tables
from starmill.plans.replay import replay
from starmill.runtime import parse_schema
from starmill.sources.errors import BadFileError
from starmill.sources.extracts import SCHEMAS, Extracts
from starmill.storage import Folder
from starmill.tables.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_batch_files,
    read_files,
    write_files,
    collect_rows,
)

FOLDER = "namespace=n/table=t"
SPECS = parse_specs({"tables": {"t": {"folder": FOLDER, "primary_key": ["k"]}}})


def make_batch_label(day):
    return BatchMetadata.new(datetime(2025, 11, day))


def test_table_settings_override_defaults_and_accept_aliases(tmp_path):
    config_path = tmp_path / "tables.toml"
    config_path.write_text(
        '[defaults]\nskiprows = 1\nchunksize = 5\nprimary_key = ["k"]\n'
        '[tables.a]\nfolder = "a"\n[tables.b]\nfolder = "b"\nrowskip = 2\ntarget_table = "c"\n'
    )
    specs = load_specs(config_path)
    assert [(spec.target, spec.format.skip_lines) for spec in specs.chosen(None)] == [
        ("a", 1),
        ("c", 2),
    ]
    with pytest.raises(KeyError, match="unknown table 'z'"):
        specs.chosen(["z"])


def test_loads_specs_from_yaml(tmp_path):
    pytest.importorskip("yaml")
    config_path = tmp_path / "tables.yml"
    config_path.write_text(
        "defaults: {encoding: shift_jis}\ntables:\n  a: {folder: a, primary_key: [k, j]}\n"
    )
    assert load_specs(config_path) == {
        "a": TableSpec("a", "a", ["k", "j"], encoding="shift_jis")
    }


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"primary_key": "k"},
        {"primary_key": ["k"], "load_mode": "replace"},
        {"load_mode": "x"},
    ],
)
def test_spec_rejects_invalid_merge_settings(settings):
    with pytest.raises(ValueError):
        TableSpec("t", FOLDER, **settings)


def test_bad_files_are_reported_and_leave_table_unchanged(lake, warehouse):
    promoted_dir = lake.root / "db_ingestion" / FOLDER
    assert not ingest_table(lake, warehouse, SPECS["t"]).exists()
    write_files(promoted_dir, {"a.csv": "k,v\n1,a\n"})
    table = ingest_table(lake, warehouse, SPECS["t"])
    version_before = table.version()
    write_files(promoted_dir, {"b.csv": "v\nx\n", "c.csv": "K,v\n1,x\n"})
    write_files(promoted_dir, {f"d{i}.csv": "v\n" for i in range(23)})
    with pytest.raises(
        BadFileError, match="b.csv: the header lacks .*first of 25 bad files"
    ) as exc_info:
        ingest_table(lake, warehouse, SPECS["t"])
    findings_df = lake.spark.read.parquet(str(get_findings(exc_info.value).location))
    reported_files = {
        problem.split(": ")[0].rpartition("/")[2]
        for (problem,) in findings_df.collect()
    }
    assert reported_files == read_files(promoted_dir).keys() - {"a.csv"}
    write_files(promoted_dir, {f"d{i}.csv": "" for i in range(23)})
    write_files(promoted_dir, {"b.csv": "k,v\n1,b\n", "c.csv": "k,v\n1,x,y\n"})
    with pytest.raises(BadFileError, match="c.csv: record 1"):
        ingest_table(lake, warehouse, SPECS["t"])
    assert (table.version(), collect_rows(table.read())) == (
        version_before,
        [("1", "a")],
    )


def test_incremental_ingest_reads_only_new_files_and_matches_full_load(
    lake, warehouse, monkeypatch
):
    original_scan = loader.count_headings
    scanned_names = []

    def ingest(files):
        write_files(lake.root / "db_ingestion" / FOLDER, files)
        scanned_names.clear()
        return ingest_table(lake, warehouse, SPECS["t"])

    def spy_scan(files, *args, **kwargs):
        scanned_names.extend(sorted(row.name for row in files.entries.collect()))
        return original_scan(files, *args, **kwargs)

    monkeypatch.setattr(loader, "count_headings", spy_scan)
    ingest({"a.csv": "k,v\n1,a\n2,a\n3,a\n", "c.csv": "k,v\n3,c\n"})
    table = ingest({"b.csv": "k,v\n2,b\n3,b\n"})
    assert scanned_names == ["b.csv"]
    assert_same_rows(table.read(), [("1", "a"), ("2", "b"), ("3", "c")])
    before = read_files(table.folder)
    assert read_files(ingest({}).folder) == before and scanned_names == []

    table.replace(table.read().limit(0))
    assert_same_rows(ingest({}).read(), [("1", "a"), ("2", "b"), ("3", "c")])


def test_schema_evolution_adds_ignored_columns_and_renames_duplicates(lake, warehouse):
    spec = TableSpec("t", FOLDER, ["k"], partition="int(k)")
    for name, text in {
        "a.csv": "k,note\n1,a\n",
        "b.csv": "k,note,note\n2,b,c\n",
    }.items():
        write_files(lake.root / "db_ingestion" / FOLDER, {name: text})
        assert ingest_table(lake, warehouse, spec).read().columns == ["k", "note"]
    stored_df = ingest_table(lake, warehouse, spec, add_columns=True).read()
    assert stored_df.columns == ["k", "note_1", "note_2"]
    assert_same_rows(stored_df, [("1", "a", None), ("2", "b", "c")])


def test_ingest_accepts_arbitrary_column_names(lake, warehouse):
    spec = TableSpec("t", FOLDER, ["my.key", "`"], partition="xxhash64(`my.key`) % 2")
    for name, text in {
        "a.csv": "my.key,`,name,,path\n1,1,a,b,c\n2,1,a,b,c\n",
        "b.csv": '`,my.key,"x,y",*\n1,1,d,e\n',
    }.items():
        write_files(lake.root / "db_ingestion" / FOLDER, {name: text})
        stored_df = ingest_table(lake, warehouse, spec, add_columns=True).read()
    assert stored_df.columns == ["my.key", "`", "name", "", "path", "x,y", "*"]
    assert_same_rows(
        stored_df,
        [("1", "1", None, None, None, "d", "e"), ("2", "1", "a", "b", "c", None, None)],
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (Folder, "publish"),
        (land, "_write_manifests"),
        (flow, "promote"),
        (loader, "merge_into"),
    ],
    ids=[
        "before_publishing",
        "before_the_manifest_on_an_object_store",
        "before_promoting",
        "before_merging",
    ],
)
def test_interrupted_flow_loses_no_data_when_new_files_arrive(
    lake, warehouse, monkeypatch, owner, step
):
    monkeypatch.setattr(Folder, "can_rename", owner is not land)
    drop_dir = lake.root / "manual_drop" / FOLDER
    write_files(drop_dir, {"a.csv": "k,v\n1,a\n2,a\n"})
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(owner, step, None)
        run_flow(lake, warehouse, SPECS, "n", "t", make_batch_label(1))
    assert list_batches(lake).count == (0 if owner in (Folder, land) else 2)
    write_files(drop_dir, {"b.csv": "w,k\nb,2\n"})
    run_flow(lake, warehouse, SPECS, "n", "t", make_batch_label(2))
    assert_same_rows(
        lake.snapshots.read("t", "20251102"), [("1", "a", None), ("2", None, "b")]
    )
    assert lake.files(f"manual_drop/{FOLDER}").entries.isEmpty()


def test_late_batch_inserts_new_keys_without_overwriting_newer_rows(lake, warehouse):
    for day, text in [(5, "k,v\n1,new\n"), (1, "k,v\n1,old\n2,old\n")]:
        write_files(lake.root / "manual_drop" / FOLDER, {"a.csv": text})
        table = run_flow(lake, warehouse, SPECS, "n", "t", make_batch_label(day))
    assert_same_rows(table.read(), [("1", "new"), ("2", "old")])


def test_dry_run_changes_nothing_and_invalid_batch_fails_flow(lake, warehouse):
    write_files(
        lake.root,
        {f"manual_drop/{FOLDER}/a.csv": "k\n1\n"}
        | make_batch_files("n/t", "20250101", "b", {"a.csv": ""}, "{"),
    )
    before = read_files(lake.root)
    assert collect_rows(process_drop_folders(lake, warehouse, SPECS, dry_run=True)) == [
        ("n", "t", 1, "dry_run", None, None)
    ]
    assert read_files(lake.root) == before
    with pytest.raises(InvalidLandingError, match="manifest_broken"):
        run_flow(lake, warehouse, SPECS, "n", "t")
    assert warehouse.tables() == []


def test_withdrawing_invalid_inputs_unblocks_ingestion(lake, warehouse):
    def deliver_and_process(day):
        write_files(lake.root / "manual_drop" / FOLDER, {f"{day}.csv": f"k\n{day}\n"})
        return process_drop_folders(
            lake, warehouse, SPECS, make_batch_label(day)
        ).first()

    write_files(
        lake.root,
        make_batch_files("n/t", "20250101", "b", {})
        | {f"manual_drop/{FOLDER}/bad.csv": "k,k\n1,1\n"},
    )
    assert deliver_and_process(1).status == "invalid"
    lake.withdraw(f"landing/{FOLDER}/run_date=20250101/batch_id=b")
    result = deliver_and_process(2)
    assert (
        result.status == "bad_file" and "repeats the required columns" in result.reason
    )
    lake.withdraw(result.reason.split(": ")[0])
    assert deliver_and_process(3)[3:5] == ("loaded", 3)


def test_replay_resets_load_set_and_logs_skipped_batches(lake, warehouse, caplog):
    write_files(
        lake.root,
        make_batch_files("n/t", "20250101", "a", {"x.csv": "k,v\n1,first\n"})
        | make_batch_files("n/t", "20250103", "c", {}),
    )
    write_files(
        lake.root,
        make_batch_files("n/t", "20250102", "b", {"x.csv": "k,v\n2,second\n"})
        | make_batch_files("n/other", "20250102", "a", {}),
    )
    write_files(
        lake.root,
        {
            f"db_ingestion/{FOLDER}/z.csv": "k,v\n2,stale\n",
            "db_ingestion/namespace=n/table=other/z.csv": "",
        },
    )
    for since, promoted_count in [
        (None, 2),
        ("20250102", 1),
        ("20260101", 0),
        (None, 2),
    ]:
        with caplog.at_level(logging.WARNING):
            replay(lake, warehouse, SPECS, since=since)
        assert load_set(lake, FOLDER).entries.count() == promoted_count
        assert_same_rows(
            warehouse.table("raw", "t").read(), [("1", "first"), ("2", "second")]
        )
    assert (
        "table=other, which has no spec" in caplog.text and "batch_id=c" in caplog.text
    )
    assert load_set(lake, "namespace=n/table=other").entries.count() == 1


def test_replace_mode_overwrites_key_groups_and_reads_each_file_once(lake, warehouse):
    specs = parse_specs(
        {
            "tables": {
                "t": {"folder": FOLDER, "load_mode": "replace", "replace_keys": ["day"]}
            }
        }
    )
    write_files(
        lake.root, {f"db_ingestion/{FOLDER}/a.csv": "day,v\nmon,a\nmon,b\ntue,c\n"}
    )
    table = ingest_table(lake, warehouse, specs["t"])
    content = b"day,v\nmon,x\nmon,x\n"
    write_files(
        lake.root,
        make_batch_files(
            "n/t",
            "20250101",
            "a",
            {"x.csv": content, "x.csv.gz": gzip.compress(content)},
        ),
    )
    replay(lake, warehouse, specs)
    assert_same_rows(table.read(), [("mon", "x"), ("mon", "x"), ("tue", "c")])


def test_every_batch_without_parts_is_reported(lake, warehouse):
    for i in range(25):
        write_files(lake.root, make_batch_files("n/t", "20250101", f"b{i}", {}))
    assert replay(lake, warehouse, SPECS).partless_batches.rows.count() == 25
    with pytest.raises(InvalidLandingError) as exc_info:
        run_flow(lake, warehouse, SPECS, "n", "t")
    assert get_findings(exc_info.value).rows.count() == 25


def test_replace_mode_keeps_latest_batch_per_key_in_flow_and_replay(
    lake, warehouse, tmp_path
):
    specs = parse_specs(
        {
            "tables": {
                "t": {"folder": FOLDER, "load_mode": "replace", "replace_keys": ["day"]}
            }
        }
    )
    drops = [
        (3, {"a.csv": "day,v\nmon,old\ntue,old\n,old\n"}),
        (5, {"a.csv": "day,v\nmon,new\n,new\n", "b.csv": "v,day\nnew,mon\n"}),
        (1, {"a.csv": "day,v\nmon,late\nwed,late\n"}),
    ]
    for day, files in drops:
        write_files(lake.root / "manual_drop" / FOLDER, files)
        table = run_flow(lake, warehouse, specs, "n", "t", make_batch_label(day))
    expected = [
        ("mon", "new"),
        ("mon", "new"),
        (None, "new"),
        ("tue", "old"),
        ("wed", "late"),
    ]
    assert_same_rows(table.read(), expected)
    fresh_warehouse = Warehouse(lake.spark, tmp_path / "fresh")
    replay(lake, fresh_warehouse, specs)
    assert_same_rows(fresh_warehouse.table("raw", "t").read(), expected)


def test_recovery_restores_snapshot_and_applies_late_batches(lake, warehouse):
    lake.snapshots.export(
        "t",
        lake.spark.sql("VALUES ('0', 'saved'), ('1', 'second') AS (k, v)"),
        "20250102",
    )
    lake.snapshots.export(
        "t", lake.spark.sql("VALUES ('9', 'damaged') AS (k, v)"), "20250109"
    )
    write_files(
        lake.root,
        make_batch_files("n/t", "20250102", "20250102T0", {"a.csv": "k,v\n1,second\n"}),
    )
    write_files(
        lake.root,
        make_batch_files(
            "n/t", "20250101", "20250105T0", {"a.csv": "k,v\n1,late\n2,late\n"}
        ),
    )
    before = read_files(lake.root)
    recover_tables(lake, warehouse, SPECS.values(), "20250108")
    assert_same_rows(
        warehouse.table("raw", "t").read(),
        [("0", "saved"), ("1", "second"), ("2", "late")],
    )
    assert read_files(lake.root) == before


def test_bad_files_are_quarantined_intact_without_blocking_ingestion(
    warehouse, tmp_path
):
    bad_files = {
        "cut.csv.gz": gzip.compress(b"k,w\n3,x\n")[:-3],
        "open.csv": b'k,w\n1,x\n2,"x',
        "void.csv.gz": b"",
    }
    write_files(Folder(tmp_path / "in") / FOLDER, {"a.csv": "k,v\n1,a\n", **bad_files})
    for _ in range(2):
        ingest_or_quarantine(
            warehouse, SPECS.values(), tmp_path / "in", tmp_path / "held"
        )
        assert collect_rows(warehouse.table("raw", "t").read()) == [("1", "a")]
        assert warehouse.table(*QUARANTINE_LOG).read().count() == 3
    assert {
        path.rpartition("/")[2]: content
        for path, content in read_files(Folder(tmp_path / "held")).items()
    } == bad_files
    with pytest.raises(FileNotFoundError, match="no source folder"):
        ingest_or_quarantine(
            warehouse, SPECS.values(), tmp_path / "mistyped", tmp_path / "held"
        )


def test_pipeline_computes_revenue_from_order_files(spark, lake, warehouse, odd_dir):
    def to_csv(table_name, *rows):
        columns = parse_schema(SCHEMAS[table_name]).names
        records = ([str(row.get(column, "")) for column in columns] for row in rows)
        return "".join(",".join(record) + "\n" for record in [columns, *records])

    line_item = {
        "salesorderid": 1,
        "salesorderdetailid": 1,
        "unitprice": "2.5",
        "orderqty": 2,
    }
    orders = [
        {"salesorderid": i, "status": 5, "orderdate": f"201{i}-06-01 00:00:00"}
        for i in (1, 2)
    ]
    files = {
        "orders/a.csv": to_csv("salesorderheader", *orders),
        "early/a.csv": to_csv(
            "salesorderdetail",
            line_item,
            line_item | {"salesorderdetailid": 2},
            line_item | {"salesorderid": 2},
        ),
        "late/a.csv": to_csv(
            "salesorderdetail", line_item | {"orderqty": 3}, line_item | {"orderqty": 4}
        ),
    }
    write_files(lake.root, files)
    drop_folders = {
        "salesorderheader": ["orders"],
        "salesorderdetail": ["early", "late"],
    }
    revenue_df = run_revenue_pipeline(
        lake, warehouse, drop_folders, Extracts(spark, odd_dir), 2011
    )
    assert collect_rows(revenue_df) == [(None, None, "shipped", None, 15, 2)]


def test_build_runs_selected_models_and_keeps_previous_version_on_failure(
    spark, warehouse, odd_dir
):
    sources = Extracts(spark, odd_dir)
    assert build_star(warehouse, sources, ["dim_address"]).passed
    version_before = warehouse.table("marts", "dim_address").version()
    build = build_star(warehouse, sources, ["obt_sales"])
    assert (len(build.tables), len(warehouse.tables("marts")), build.passed) == (
        7,
        8,
        False,
    )

    failing_df = sources["address"].selectExpr(
        "addressid", "stateprovinceid", "string(raise_error('made up')) AS city"
    )
    with pytest.raises(Exception, match="made up"):
        build_star(
            warehouse, ChainMap({"address": failing_df}, sources), ["dim_address"]
        )
    assert (
        warehouse.table("marts", "dim_address").version(),
        spark.table("marts.dim_address").count(),
    ) == (version_before, 4)
    with pytest.raises(KeyError, match="unknown models"):
        build_star(warehouse, sources, ["dim_nothing"])


def test_calendar_handles_leap_day_and_empty_range(spark):
    calendar_df = build_calendar(spark, date(2024, 2, 28), date(2024, 3, 1)).select(
        "prior_year_date_day", "day_of_week", "day_of_week_name"
    )
    assert collect_rows(calendar_df) == [
        (date(2023, 2, 28), 3, "Wednesday"),
        (date(2023, 2, 28), 4, "Thursday"),
        (date(2023, 3, 1), 5, "Friday"),
    ]
    assert build_calendar(spark, date(2024, 1, 2), date(2024, 1, 1)).isEmpty()
