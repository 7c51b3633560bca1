"""End-to-end tests for the command-line interface."""

import pytest

from starmill.cli import main
from starmill.runtime import parse_schema
from starmill.sources.seeds import SEEDS
from starmill.storage import Folder
from tests.support import read_files, write_files


@pytest.fixture
def starmill(lake, warehouse, capsys):
    def run_cli(*args, code=0, now="2025-11-01"):
        assert (
            main(
                [
                    "--lake",
                    str(lake.root),
                    "--warehouse",
                    str(warehouse.root),
                    "--now",
                    now,
                    *args,
                ]
            )
            == code
        )
        return capsys.readouterr().out

    return run_cli


def test_pipeline_from_manual_drop_to_sql_and_retention(lake, starmill):
    write_files(
        lake.root / "manual_drop",
        {
            "namespace=films/table=links/a.csv": "movieId,imdbId\n1,007\n",
            "namespace=x/table=y/a.csv": "k\n",
        },
    )
    assert "no_spec" in starmill("sweep", code=1)
    assert "007" in starmill(
        "sql", "SELECT imdbId FROM raw.links WHERE movieId = :id", "id=1"
    )

    write_files(lake.root / "downloads", {"b.csv": "movieId,imdbId\n1,008,,\n"})
    starmill("repair", "downloads", "films", "links", now="2025-11-02")
    assert "_b.csv" in starmill("promote", "films", "links")
    starmill("nightly", "unknown", code=1)
    starmill("nightly", "links", now="2025-11-02")
    assert "008" in starmill("sql", "FROM raw.links")
    starmill("restore", "links", "20251101")
    assert "007" in starmill("sql", "FROM raw.links")

    assert "compress" in starmill("clean-landing", now="2026-06-01")
    starmill("verify")
    assert "parts/a.csv" in starmill("retired")
    write_files(
        lake.root, {"landing/namespace=x/table=y/run_date=1/batch_id=empty/": ""}
    )
    assert "manifest_missing" in starmill("validate", code=1)


def test_build_reports_failing_tests_in_exit_code(starmill, odd_dir):
    assert "dim_date" in starmill("build", "dim_date", "--extracts", odd_dir)
    starmill("build", "dim_product", "--extracts", odd_dir, code=1)
    assert "not_json" in starmill("weather", f"{odd_dir}/weather_payloads.parquet")
    assert "utc_offset" in starmill("tables", "--schema", "logs")


def test_pipeline_steps_can_run_individually(lake, starmill):
    inbox = "manual_drop/namespace=films/table=movies"
    write_files(lake.root, {f"{inbox}/a.csv": "movieId,title\n1,First\n"})
    assert "parts/a.csv" in starmill("land", inbox, "--run-date", "20251030")
    assert "2025-10-30" in starmill("batches")
    starmill("replay", "--since", "20251001", "--snapshot")
    starmill("flow", "films", "movies", "--copy")
    starmill("ingest", "movies")
    starmill("snapshot", now="2025-11-03")
    assert lake.snapshots.days("movies") == ["20251101", "20251103"]

    starmill("stream", "movies", str(lake.root / inbox))
    starmill("compact", "live", "movies")
    assert "First" in starmill("sql", "FROM live.movies")
    assert "_a.csv" in starmill("clean-promoted", "--dry-run", now="2999-01-01")


def test_source_archive_and_snapshot_paths_can_be_outside_lake(starmill, tmp_path):
    write_files(
        Folder(tmp_path / "mail"),
        {f"{number}.csv": f"movieId\n{number}\n" for number in range(60)},
    )
    path_args = (
        "--archive",
        str(tmp_path / "cold"),
        "--snapshots",
        str(tmp_path / "saved"),
    )
    starmill(
        *path_args, "flow", "films", "links", "--src", str(tmp_path / "mial"), code=1
    )
    starmill(*path_args, "flow", "films", "links", "--src", str(tmp_path / "mail"))
    assert starmill("retired").count(f"file\tfile:{tmp_path}/mail/") == 60
    starmill(*path_args, "daily", now="2999-01-01")
    assert (
        len(list(tmp_path.glob("cold/*/*/*.csv"))) == 60
        and not (tmp_path / "lake" / "snapshots").exists()
    )
    starmill(*path_args, "recover", "20251101", "links")
    assert starmill("sql", "SELECT count(*) AS n FROM raw.links") == "n\n60\n"
    write_files(
        Folder(tmp_path / "unchecked"),
        {"namespace=films/table=links/a.csv": "imdbId\n1\n"},
    )
    assert "the header lacks" in starmill(
        "admit", str(tmp_path / "unchecked"), str(tmp_path / "held"), "links", code=1
    )


def test_seeds_and_tests_can_be_declared_in_toml(starmill, warehouse, tmp_path):
    def write_declarations(column):
        (tmp_path / "shops.toml").write_text(
            '[[seeds]]\nname = "shops"\n'
            'config = { schema = "retail", column_types = { id = "integer", rent = "numeric" } }\n'
            f'columns = [{{ name = "{column}", tests = ["unique", "not_null"] }}]\n'
        )
        return "--declarations", str(tmp_path / "shops.toml")

    starmill("test", *write_declarations("id"), code=1)
    write_files(Folder(tmp_path), {"shops.csv": "rent,id\n0.25,1\n0.25,2\n"})
    starmill("seed", str(tmp_path), *write_declarations("id"))
    files_before = read_files(warehouse.root)
    starmill("test", "shops", *write_declarations("id"))
    assert "retail.shops\trent\tunique\t1\tFalse" in starmill(
        "test", *write_declarations("rent"), code=1
    )
    with pytest.raises(ValueError, match="unknown tested columns of shops"):
        starmill("test", *write_declarations("floor"))
    assert read_files(warehouse.root) == files_before and "0.2500" in starmill(
        "sql", "FROM retail.shops"
    )


def test_star_schema_can_be_built_from_seeds(lake, starmill):
    seeds = {
        "salescustomer.csv": "customerid,personid,storeid,territoryid\n1,,5,\n",
        "store.csv": "businessentityid,storename,salespersonid,modifieddate\n5,Corner Shop,,\n",
        "person.csv": ",".join(parse_schema(SEEDS["person"].columns).names),
    }
    write_files(lake.root, seeds)
    starmill("seed", str(lake.root), "salescustomer", "store", "person")
    starmill("build", "dim_customer")
    starmill("test", "dim_customer")
    assert "Corner Shop" in starmill("sql", "FROM marts.dim_customer")
