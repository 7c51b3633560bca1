"""Tests for landing, promotion, retention and repair on a real filesystem. Malformed files are synthetic."""

import gzip
import io
import json
import os
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.landing.catalog import list_batches, resolve_batch, summarize_batches
from starmill.landing.lake import WorkingCopy
from starmill.landing.land import BatchMetadata, land_folder
from starmill.landing.profile import measure, measure_file
from starmill.landing.promote import load_set, promote_batch
from starmill.landing.repair import repaired_files
from starmill.landing.retention import RetentionPolicy, age_out_promoted, clean_landing
from starmill.landing.validate import validate_batches, verify_manifests
from starmill.runtime import create_small_dataframe, utc_now
from starmill.sources.csv_blocks import CsvFormat
from starmill.sources.extracts import SCHEMAS
from starmill.sources.listing import list_tree
from starmill.storage import Folder
from tests.plain_lake import figures
from tests.support import (
    assert_same_rows,
    make_batch_files,
    read_files,
    write_files,
    collect_rows,
)

NOW = datetime(2025, 11, 1, 12)
FOLDER = "namespace=n/table=t"
DROP = f"manual_drop/{FOLDER}"


def listed(listing, column="path"):
    return sorted(
        entry[column]
        for entry in listing.entries.collect()
        if not entry.asDict().get("is_dir")
    )


class ShortReadStream(io.BytesIO):
    def read(self, size=-1):
        return super().read(2)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([b"\r", b"\n", b"a", b"\xff"])).map(b"".join))
def test_file_stats_are_independent_of_chunk_boundaries(content):
    assert tuple(measure(ShortReadStream(content)).values()) == figures(content)


def test_list_tree_is_complete_across_multiple_walks(lake):
    files = {f"{a}/{b}/_{c} %.x": "12" for a in "ab" for b in "cde" for c in "fg"} | {
        "a/empty/": "",
        ".top": "",
    }
    write_files(lake.root, files)
    listing = list_tree(lake.spark, lake.root, folders_per_walk=2)
    assert listed(listing) == sorted(path for path in files if not path.endswith("/"))
    assert (
        listing.entries.where("is_dir").count(),
        listing.count,
        listing.total_bytes,
        listing.largest_bytes,
    ) == (9, 13, 24, 2)


def test_partition_count_depends_only_on_selected_files(lake):
    write_files(lake.root, {"a.csv": "k\n", "b.txt": ""})
    large_listing = replace(list_tree(lake.spark, lake.root), total_bytes=1 << 40)
    assert large_listing.spread().rdd.getNumPartitions() > 1000
    assert (
        large_listing.files("*.csv").spread().rdd.getNumPartitions()
        == large_listing.select("path").spread().rdd.getNumPartitions()
        == 1
    )


@pytest.mark.parametrize("can_rename", [True, False], ids=["disk", "object_store"])
def test_landing_preserves_bytes_and_writes_valid_manifest(
    lake, monkeypatch, can_rename
):
    monkeypatch.setattr(Folder, "can_rename", can_rename)
    write_files(
        lake.root / DROP, {"b.csv": b"k\r\n\xff\r\n", "_a é.csv": "", "c.txt": "other"}
    )
    metadata = BatchMetadata.new(NOW, notes='say "hi"')
    before = read_files(lake.root)
    assert land_folder(lake, DROP, metadata, move=True, dry_run=True).count() == 2
    assert read_files(lake.root) == before

    for _ in range(2):
        land_folder(lake, DROP, metadata)
    batch_files = read_files(lake.root / metadata.folder("n", "t"))
    manifest = json.loads(batch_files.pop("manifest.json"))
    assert batch_files == {"parts/b.csv": b"k\r\n\xff\r\n", "parts/_a é.csv": b""}
    assert [(file["path"], file["rows"]) for file in manifest["files"]] == [
        ("parts/_a é.csv", 0),
        ("parts/b.csv", 1),
    ]
    assert (manifest["table"], manifest["extracted_at"], manifest["notes"]) == (
        "t",
        "2025-11-01T12:00:00Z",
        'say "hi"',
    )
    assert validate_batches(list_batches(lake))[0] == 0
    assert collect_rows(verify_manifests(list_batches(lake)).select("status")) == [
        ("ok",),
        ("ok",),
    ]


def test_moved_file_is_not_listed_until_redelivered(lake):
    write_files(lake.root / DROP, {"a.csv": "k\n1\n", "c.txt": "other"})
    land_folder(lake, DROP, move=True)
    assert listed(lake.list(DROP), "name") == ["c.txt"]
    assert land_folder(lake, DROP, move=True).count() == 0
    assert summarize_batches(list_batches(lake)).count() == 1
    write_files(lake.root / DROP, {"a.csv": "k\n2\n"})
    assert listed(lake.files(DROP), "name") == ["a.csv"]


def test_lands_changed_file_with_same_name_size_and_mtime(lake, tmp_path):
    external_dir = tmp_path / "elsewhere" / FOLDER
    for content in ("k\n1\n", "k\n2\n"):
        write_files(Folder(external_dir), {"a.csv": content})
        os.utime(external_dir / "a.csv", (1, 1))
        assert lake.purgeable().isEmpty()
        assert [
            land_folder(lake, str(external_dir), move=True).count() for _ in range(2)
        ] == [1, 0]
    assert collect_rows(lake.purgeable()) == [(f"file:{external_dir}/a.csv", False)]
    with pytest.raises(FileNotFoundError, match="no source folder"):
        land_folder(lake, f"manual_dorp/{FOLDER}")


@pytest.mark.parametrize(
    "change", [{"a.csv": "k\n2\n"}, {"b.csv": "k\n"}], ids=["edited", "added"]
)
def test_landed_batch_is_immutable(lake, change):
    metadata = BatchMetadata.new(NOW)
    write_files(lake.root / DROP, {"a.csv": "k\n1\n"})
    land_folder(lake, DROP, metadata)
    write_files(lake.root / DROP, change)
    before = read_files(lake.root)
    with pytest.raises(Exception, match="FileExistsError"):
        land_folder(lake, DROP, metadata, move=True)
    assert read_files(lake.root) == before


def test_promotion_resolves_batches_and_keeps_earlier_files(lake):
    write_files(
        lake.root,
        make_batch_files("n/t", "20250101", "a", {"x.csv": "k\n"})
        | make_batch_files("n/t", "20250101", "b", {"y.csv.gz": gzip.compress(b"k\n")}),
    )
    write_files(
        lake.root,
        make_batch_files("n/t", "20241231", "z", {})
        | {f"db_ingestion/{FOLDER}/earlier.csv": "k\n"},
    )
    landed_files = read_files(lake.root / "landing")
    for batch_id in ("latest", "a"):
        assert promote_batch(lake, "n", "t", batch_id=batch_id).count() == 1
    before = read_files(lake.root)
    assert (
        promote_batch(lake, "n", "t", batch_id="a").count() == 0
        and read_files(lake.root) == before
    )
    assert listed(load_set(lake, FOLDER), "name") == [
        "earlier.csv",
        "t_20250101_batch_id=a_x.csv",
        "t_20250101_batch_id=b_y.csv",
    ]
    assert read_files(lake.root / "landing") == landed_files
    with pytest.raises(FileNotFoundError, match="no parts folder"):
        promote_batch(lake, "n", "t", "20241231")
    with pytest.raises(LookupError, match="no batch 'a' on 20241231"):
        resolve_batch(summarize_batches(list_batches(lake)), "n", "t", "20241231", "a")


def test_retention_resumes_after_failure_and_only_soft_deletes_from_user_lake(
    lake, monkeypatch
):
    for age in (130, 120, 100, 70, 10):
        write_files(
            lake.root,
            make_batch_files(
                "n/t",
                f"{NOW - timedelta(days=age):%Y%m%d}",
                f"b{age}",
                {f"{age}.csv": f"k\n{age}\n"},
            ),
        )
    promote_batch(lake, "n", "t", batch_id="b70")
    before = read_files(lake.root)
    plan_df = clean_landing(lake, NOW, dry_run=True).orderBy("run_date")
    assert [row.action for row in plan_df.collect()] == [
        "delete",
        "delete",
        "compress",
        "compress",
        "keep",
    ]
    assert read_files(lake.root) == before

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(lake, "retire", None)
        clean_landing(lake, NOW)
    for _ in range(2):
        clean_landing(lake, NOW)
        assert listed(list_batches(lake).where("is_data"), "name") == [
            "10.csv",
            "100.csv.gz",
            "70.csv.gz",
        ]
    assert summarize_batches(list_batches(lake)).count() == 3
    changed_paths = {path for path, _ in before.items() - read_files(lake.root).items()}
    assert changed_paths == {f"promoted/{FOLDER}/_current.json"}
    (promoted_path,) = listed(load_set(lake, FOLDER))
    with lake.root.open(promoted_path, unpack=True) as stream:
        assert stream.read() == b"k\n70\n"


def test_promoted_files_survive_batch_deletion_and_are_archived_intact(spark):
    files = make_batch_files(
        "n/t", "20250101", "a", {"x.csv": "k\n"}
    ) | make_batch_files("n/t", "20250102", "b", {"y.csv": "k\n"})
    lake = WorkingCopy(
        create_small_dataframe(
            spark,
            [(path, text.encode(), NOW) for path, text in files.items()],
            SCHEMAS["lake_files"],
        )
    )
    for batch_id in "ab":
        promote_batch(lake, "n", "t", batch_id=batch_id)
    clean_landing(lake, NOW, RetentionPolicy(protected=1))
    assert not lake.root.exists(f"landing/{FOLDER}/run_date=20250101/batch_id=a")
    paths = listed(load_set(lake, FOLDER))
    assert [
        measure_file(lake.root, path, unpack=True)["content_size"] for path in paths
    ] == [2, 2]
    assert (
        age_out_promoted(lake, NOW + timedelta(days=60))
        .where("action != 'keep'")
        .isEmpty()
    )
    age_out_promoted(lake, NOW + timedelta(days=61))
    names = ("t_20250101_batch_id=a_x.csv", "t_20250102_batch_id=b_y.csv")
    assert read_files(lake.archive) == {f"{FOLDER}/{name}": b"k\n" for name in names}
    assert listed(load_set(lake, FOLDER)) == []


@pytest.mark.parametrize("path", ["../outside.csv", "/outside.csv"])
def test_working_copy_rejects_path_traversal(spark, path):
    with pytest.raises(Exception, match="leaves its folder"):
        WorkingCopy(
            create_small_dataframe(spark, [(path, b"", NOW)], SCHEMAS["lake_files"])
        )


@pytest.mark.parametrize(
    ("mode", "final_path"), [("archive", f"archive/{FOLDER}/a.csv"), ("delete", None)]
)
def test_expired_promoted_files_are_removed_from_load_set(lake, mode, final_path):
    write_files(
        lake.root / "db_ingestion", {f"{FOLDER}/a.csv": "k\n1\n", "top.csv": ""}
    )
    as_of = utc_now() + timedelta(days=61)
    before = read_files(lake.root)
    expected = [(f"db_ingestion/{FOLDER}/a.csv", mode, final_path, 4)]
    assert_same_rows(age_out_promoted(lake, as_of, mode=mode, dry_run=True), expected)
    assert read_files(lake.root) == before
    assert_same_rows(age_out_promoted(lake, as_of, mode=mode), expected)
    assert read_files(lake.root / "archive") == (
        {f"{FOLDER}/a.csv": b"k\n1\n"} if final_path else {}
    )
    assert listed(load_set(lake, FOLDER)) == []
    assert age_out_promoted(lake, as_of, mode=mode).count() == 0


def test_repair_supports_custom_dialect_and_is_idempotent(lake, configure):
    configure({"spark.starmill.csv.rangeBytes": "9"})
    original = "k\n1;;\n;;\n'a;''表'''\r\n2;x;\n3; \n"
    write_files(lake.root / "in", {"a.csv": original.encode("cp932"), "empty.csv": ""})
    with repaired_files(lake.files("in"), CsvFormat("cp932", ";", "'"), "utf-16") as (
        copies,
        records,
    ):
        repaired = {
            name: content.decode("utf-16")
            for name, content in read_files(copies.root).items()
        }
        assert repaired == {
            "a.csv": "k\n1\n''\n'a;''表'''\n2;x;\n3; \n",
            "empty.csv": "",
        }
        with repaired_files(
            copies, CsvFormat("utf-16", ";", "'"), "utf-16"
        ) as second_pass:
            assert read_files(second_pass.copies.root) == read_files(copies.root)
            assert_same_rows(
                second_pass.records.drop("repaired"), records.drop("repaired")
            )
    assert not copies.root.exists()
    assert lake.root.read_bytes("in/a.csv").decode("cp932") == original
