"""Run a job on a lake and a warehouse. The exit code is 1 if the job found problems."""

from __future__ import annotations

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from starmill.declarations import load_declarations
from starmill.findings import Findings, get_findings
from starmill.ingest.loader import ingest_tables, get_raw_table, snapshot_table
from starmill.ingest.quarantine import ingest_or_quarantine
from starmill.ingest.specs import DEFAULT_CONFIG, Specs, load_specs
from starmill.ingest.weather import log_observations
from starmill.landing.catalog import LATEST, TABLE_KEY, catalog_batches, list_batches
from starmill.landing.lake import Lake
from starmill.landing.land import BatchMetadata, assign_table, land_files, land_folder
from starmill.landing.promote import promote_batch
from starmill.landing.repair import repaired_files
from starmill.landing.retention import (
    RETENTION_DAYS,
    RetentionPolicy,
    age_out_promoted,
    clean_landing,
)
from starmill.landing.validate import validate_batches, verify_manifests
from starmill.marts.star import MARTS_SCHEMA, MODELS
from starmill.plans.build import build_star
from starmill.plans.daily import run_daily
from starmill.plans.flow import (
    InvalidLandingError,
    NoSpecError,
    run_flow,
    process_drop_folders,
)
from starmill.plans.nightly import run_nightly
from starmill.plans.recover import recover_tables
from starmill.plans.replay import replay
from starmill.quality.checks import RESULT_SCHEMA
from starmill.quality.stored import check_stored_tables
from starmill.runtime import checkpoint, create_small_dataframe, utc_now
from starmill.session import build_session
from starmill.sources.csv_blocks import CsvFormat
from starmill.sources.errors import BadFileError
from starmill.sources.extracts import SCHEMAS, Extracts
from starmill.sources.seeds import SEEDS, load_seeds, get_stored_seeds
from starmill.streaming.raw import stream_files
from starmill.tables.warehouse import Warehouse

logger = logging.getLogger("starmill")


@dataclass(frozen=True)
class JobContext:
    """Shared resources and settings passed to every job."""

    lake: Lake
    warehouse: Warehouse
    specs: Specs
    now: datetime
    rows_shown: int | None

    @property
    def today(self) -> str:
        return f"{self.now:%Y%m%d}"

    def show(self, df: DataFrame) -> None:
        """Print rows as TSV, up to `rows_shown` if set. Rows are fetched one partition at a time."""
        writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(
            (
                df if self.rows_shown is None else df.limit(self.rows_shown)
            ).toLocalIterator()
        )

    def report(self, findings: Findings | None) -> None:
        if findings:
            self.show(findings.rows)


Job = Callable[..., bool | None]
_JOBS: dict[str, tuple[Job, dict[str, dict]]] = {}

_FLAG = {"action": "store_true"}
_TABLE_ARGS = {"namespace": {}, "table": {}}
_TABLE_LIST_ARGS = {
    "tables": {"nargs": "*", "help": "configured tables; all by default"}
}
_PATH_OPTIONS = {"help": "relative to the lake, or an absolute path or URI"}
_DECLARATION_ARGS = {
    "--declarations": {
        "help": "a TOML or YAML file, or a folder of them; the built-in ones by default"
    }
}
_PATTERN_ARGS = {"--pattern": {"default": "*.csv"}}
_FLOW_ARGS = {
    **_PATTERN_ARGS,
    "--run-date": {"help": "YYYYMMDD; today by default"},
    "--copy": {
        "dest": "move",
        "action": "store_false",
        "help": "leave the files in the drop folder",
    },
    "--keep-columns": {
        "dest": "add_columns",
        "action": "store_false",
        "help": "ignore new columns",
    },
    "--dry-run": _FLAG,
}


def _register_job(
    name: str, arguments: dict[str, dict] | None = None
) -> Callable[[Job], Job]:
    """Register the decorated function as a subcommand. A job returns True if it found problems."""

    def register(job: Job) -> Job:
        _JOBS[name] = job, arguments or {}
        return job

    return register


@_register_job(
    "flow", {**_TABLE_ARGS, **_FLOW_ARGS, "--src": {"dest": "source", **_PATH_OPTIONS}}
)
def _flow(
    run: JobContext, namespace: str, table: str, run_date: str | None, **options
) -> None:
    """Land, validate, promote and merge one table's incoming files, then snapshot the table."""
    metadata = BatchMetadata.new(run.now, run_date=run_date)
    run_flow(run.lake, run.warehouse, run.specs, namespace, table, metadata, **options)


@_register_job("sweep", _FLOW_ARGS)
def _sweep(run: JobContext, run_date: str | None, **options) -> bool:
    """Run the flow for every drop folder, continuing on failure."""
    results = process_drop_folders(
        run.lake,
        run.warehouse,
        run.specs,
        BatchMetadata.new(run.now, run_date=run_date),
        **options,
    )
    run.show(results)
    return not results.where("reason IS NOT NULL").isEmpty()


@_register_job("nightly", {**_TABLE_LIST_ARGS, "--add-columns": _FLAG})
def _nightly(run: JobContext, tables: list[str], add_columns: bool) -> None:
    """Validate the landing zone, then merge and snapshot the tables."""
    run.show(
        run_nightly(
            run.lake, run.warehouse, run.specs.chosen(tables), run.today, add_columns
        )
    )


@_register_job("daily")
def _daily(run: JobContext) -> None:
    """Validate, promote each run date's latest batch, merge, snapshot, clean the landing zone and archive."""
    report = run_daily(run.lake, run.warehouse, run.specs.values(), run.now)
    run.show(report.problems)
    run.report(report.partless_batches)


@_register_job(
    "admit",
    {
        "source": {"help": "holds each table's folder"},
        "quarantine": {},
        **_TABLE_LIST_ARGS,
    },
)
def _admit(run: JobContext, source: str, quarantine: str, tables: list[str]) -> bool:
    """Merge the valid files from an unvalidated delivery and quarantine the invalid ones."""
    quarantined = ingest_or_quarantine(
        run.warehouse, run.specs.chosen(tables), source, quarantine
    )
    run.show(quarantined)
    return not quarantined.isEmpty()


@_register_job(
    "replay",
    {
        "--namespace": {},
        "--table": {},
        "--since": {"help": "first run date"},
        "--snapshot": _FLAG,
    },
)
def _replay(run: JobContext, snapshot: bool, **filters) -> None:
    """Replay landed batches into the raw tables in chronological order."""
    result = replay(
        run.lake,
        run.warehouse,
        run.specs,
        snapshot_day=run.today if snapshot else None,
        **filters,
    )
    run.report(result.partless_batches)


@_register_job(
    "land",
    {
        "folder": _PATH_OPTIONS,
        "--namespace": {},
        "--table": {},
        "--run-date": {},
        "--encoding": {"default": "utf-8"},
        "--notes": {"default": ""},
        **_PATTERN_ARGS,
        "--move": _FLAG,
        "--dry-run": _FLAG,
    },
)
def _land(
    run: JobContext,
    folder: str,
    run_date: str | None,
    encoding: str,
    notes: str,
    **options,
) -> None:
    """Land a folder's files as a batch with a manifest."""
    metadata = BatchMetadata.new(
        run.now, run_date=run_date, encoding=encoding, notes=notes
    )
    run.show(land_folder(run.lake, folder, metadata, **options))


@_register_job(
    "repair",
    {
        "folder": _PATH_OPTIONS,
        **_TABLE_ARGS,
        "--delimiter": {"default": ","},
        "--quote": {"default": '"'},
        "--meta-records": {"type": int, "default": 0},
        "--encoding": {"default": "utf-8"},
        "--target-encoding": {"default": "utf-8"},
    },
)
def _repair(
    run: JobContext,
    folder: str,
    namespace: str,
    table: str,
    target_encoding: str,
    **layout,
) -> None:
    """Strip extra trailing delimiters from a folder's files and land the repaired copies."""
    metadata = BatchMetadata.new(run.now, source="download", encoding=target_encoding)
    with repaired_files(
        run.lake.source_files(folder), CsvFormat(**layout), target_encoding
    ) as (copies, _):
        run.show(land_files(run.lake, assign_table(copies, namespace, table), metadata))


@_register_job("batches")
def _batches(run: JobContext) -> None:
    """List the landing batches in chronological order."""
    run.show(catalog_batches(run.lake).orderBy(*TABLE_KEY, "position"))


@_register_job("validate", {"--namespace": {}, "--table": {}})
def _validate(run: JobContext, **filters) -> bool:
    """Find structurally invalid batches."""
    count, problems = validate_batches(list_batches(run.lake, **filters))
    run.show(problems)
    return count > 0


@_register_job("verify", {"--namespace": {}, "--table": {}, "--since": {}})
def _verify(run: JobContext, **filters) -> bool:
    """Find landed files that no longer match their manifest."""
    mismatches = checkpoint(
        verify_manifests(list_batches(run.lake, **filters)).where("status != 'ok'")
    )
    run.show(mismatches)
    return not mismatches.isEmpty()


@_register_job(
    "promote", {**_TABLE_ARGS, "--run-date": {}, "--batch-id": {"default": LATEST}}
)
def _promote(run: JobContext, **batch) -> None:
    """Add a batch to its table's load set."""
    run.show(promote_batch(run.lake, **batch))


@_register_job("withdraw", {"path": _PATH_OPTIONS})
def _withdraw(run: JobContext, path: str) -> None:
    """Soft-delete an invalid file or batch that blocks its table from loading."""
    run.lake.withdraw(path)


@_register_job("ingest", {**_TABLE_LIST_ARGS, "--add-columns": _FLAG})
def _ingest(run: JobContext, tables: list[str], add_columns: bool) -> None:
    """Merge the load sets into the raw tables."""
    ingest_tables(
        run.lake, run.warehouse, run.specs.chosen(tables), add_columns=add_columns
    )


@_register_job(
    "stream", {"table": {}, "inbox": {"help": "the folder that the files arrive in"}}
)
def _stream(run: JobContext, table: str, inbox: str) -> None:
    """Incrementally merge files that arrived since the last run into live.TABLE."""
    spec = run.specs[table]
    checkpoint_dir = run.lake.root / "stream_progress" / spec.name
    stream_files(
        run.lake, inbox, run.warehouse.table("live", spec.target), spec, checkpoint_dir
    )


@_register_job("snapshot", _TABLE_LIST_ARGS)
def _snapshot(run: JobContext, tables: list[str]) -> None:
    """Snapshot the raw tables under today's date."""
    for spec in run.specs.chosen(tables):
        snapshot_table(run.lake, run.warehouse, spec, run.today)


@_register_job("restore", {"table": {}, "day": {"help": "YYYYMMDD"}})
def _restore(run: JobContext, table: str, day: str) -> None:
    """Restore a raw table from the given day's snapshot."""
    spec = run.specs[table]
    get_raw_table(run.warehouse, spec).replace(
        run.lake.snapshots.read(spec.target, day), spec.partition
    )


@_register_job(
    "recover",
    {
        "day": {"help": "the last day whose snapshots are trusted, as YYYYMMDD"},
        **_TABLE_LIST_ARGS,
    },
)
def _recover(run: JobContext, day: str, tables: list[str]) -> None:
    """Rebuild lost raw tables from their latest trusted snapshots and replay subsequent batches."""
    recover_tables(run.lake, run.warehouse, run.specs.chosen(tables), day)


@_register_job(
    "clean-landing",
    {
        "--delete-after-days": {
            "type": int,
            "default": RetentionPolicy.delete_after_days,
        },
        "--compress-after-days": {
            "type": int,
            "default": RetentionPolicy.compress_after_days,
        },
        "--protected": {"type": int, "default": RetentionPolicy.protected},
        "--dry-run": _FLAG,
    },
)
def _clean_landing(run: JobContext, dry_run: bool, **policy) -> None:
    """Compress older batches and soft-delete expired ones."""
    plan = clean_landing(run.lake, run.now, RetentionPolicy(**policy), dry_run)
    run.show(plan.where("action != 'keep'").select("batch_path", "action"))


@_register_job(
    "clean-promoted",
    {
        "--retention-days": {"type": int, "default": RETENTION_DAYS},
        "--mode": {"choices": ["archive", "delete"], "default": "archive"},
        "--dry-run": _FLAG,
    },
)
def _clean_promoted(run: JobContext, **options) -> None:
    """Archive or delete expired files from the load sets."""
    run.show(age_out_promoted(run.lake, run.now, **options).where("action != 'keep'"))


@_register_job("compact", {"schema": {}, "table": {}})
def _compact(run: JobContext, schema: str, table: str) -> None:
    """Compact the small files left in a table by repeated appends."""
    run.warehouse.table(schema, table).compact()


@_register_job("retired")
def _retired(run: JobContext) -> None:
    """List purgeable paths: files, trees (delete recursively) and folders (delete only once empty)."""
    stores = [
        *run.warehouse.tables(),
        *map(run.lake.promoted, run.lake.promoted_folders()),
        run.lake.snapshots,
    ]
    trees = [
        ("tree", folder.uri) for store in stores for folder in store.stale_folders()
    ]
    entries = run.lake.purgeable().selectExpr(
        "if(is_dir, 'folder', 'file') AS kind", "uri"
    )
    run.show(
        entries.union(
            create_small_dataframe(run.lake.spark, trees, "kind string, uri string")
        ).sort("uri", ascending=False)
    )


@_register_job(
    "weather",
    {"payloads": {"help": "Parquet files of fetch_id, fetched_at and payload"}},
)
def _weather(run: JobContext, payloads: str) -> None:
    """Flatten weather payloads and append them to logs.weather; list the rejected ones."""
    fetches = run.lake.spark.read.schema(SCHEMAS["weather_payloads"]).parquet(payloads)
    report = log_observations(run.warehouse.table("logs", "weather"), fetches, run.now)
    run.show(report.refused_rows.select("fetch_id", "rejection"))


@_register_job(
    "seed",
    {
        "folder": {"help": "holds NAME.csv for each table"},
        "tables": {"nargs": "*"},
        **_DECLARATION_ARGS,
    },
)
def _seed(
    run: JobContext, folder: str, tables: list[str], declarations: str | None
) -> None:
    """Load CSV extracts into typed source tables."""
    seeds = load_declarations(declarations).seeds if declarations else SEEDS
    load_seeds(run.warehouse, folder, {name: seeds[name] for name in tables or seeds})


@_register_job("test", {"tables": {"nargs": "*"}, **_DECLARATION_ARGS})
def _test(run: JobContext, tables: list[str], declarations: str | None) -> bool:
    """Run the declared column tests on the stored seeds and models without rebuilding them."""
    default_tests = {
        (MARTS_SCHEMA, name): model.tests for name, model in MODELS.items()
    }
    tests = load_declarations(declarations).tests if declarations else default_tests
    results = check_stored_tables(run.warehouse, tests, tables)
    run.show(create_small_dataframe(run.warehouse.spark, results, RESULT_SCHEMA))
    return not all(result.passed for result in results)


@_register_job(
    "build",
    {
        "models": {"nargs": "*"},
        "--extracts": {"help": "folder of Parquet sources; the seeds by default"},
    },
)
def _build(run: JobContext, models: list[str], extracts: str | None) -> bool:
    """Build, store and test the star schema."""
    sources = (
        Extracts(run.warehouse.spark, extracts)
        if extracts
        else get_stored_seeds(run.warehouse)
    )
    result = build_star(run.warehouse, sources, models)
    run.show(result.summary())
    return not result.passed


@_register_job("tables", {"--schema": {}})
def _tables(run: JobContext, schema: str | None) -> None:
    """List the stored tables and their columns."""
    run.show(run.warehouse.describe(schema))


@_register_job(
    "sql", {"query": {}, "parameters": {"nargs": "*", "metavar": "NAME=VALUE"}}
)
def _sql(run: JobContext, query: str, parameters: list[str]) -> None:
    """Run a SQL query against the stored tables, with :NAME parameters bound as values."""
    run.warehouse.attach()
    run.show(
        run.warehouse.spark.sql(
            query, args=dict(parameter.split("=", 1) for parameter in parameters)
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmill", description=__doc__)
    parser.add_argument("--lake", default="lake", help="path or URI of the lake")
    parser.add_argument(
        "--warehouse", default="warehouse", help="path or URI of the warehouse"
    )
    parser.add_argument(
        "--archive", help="path or URI of the archive; inside the lake by default"
    )
    parser.add_argument(
        "--snapshots", help="path or URI of the snapshots; inside the lake by default"
    )
    parser.add_argument(
        "--config", default=DEFAULT_CONFIG, help="table specs, as TOML or YAML"
    )
    parser.add_argument(
        "--now", type=datetime.fromisoformat, help="the clock, as UTC wall time"
    )
    parser.add_argument(
        "--show", type=int, help="how many rows of a result to print; all by default"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, arguments) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for flag, settings in arguments.items():
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return its exit code."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session()
    run = JobContext(
        Lake(spark, args.pop("lake"), args.pop("archive"), args.pop("snapshots")),
        Warehouse(spark, args.pop("warehouse")),
        load_specs(args.pop("config")),
        args.pop("now") or utc_now(),
        args.pop("show"),
    )
    job, _ = _JOBS[args.pop("job")]
    try:
        return int(bool(job(run, **args)))
    except (
        BadFileError,
        InvalidLandingError,
        NoSpecError,
        FileNotFoundError,
        LookupError,
    ) as error:
        logger.error("%s: %s", type(error).__name__, error)
        run.report(get_findings(error))
        return 1
