"""Daily pipeline for landed data: validate, promote, merge, snapshot, clean up and archive."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmill.findings import Findings
from starmill.ingest.loader import ingest_tables
from starmill.ingest.specs import TableSpec
from starmill.landing.catalog import list_batches, summarize_batches
from starmill.landing.lake import Lake
from starmill.landing.promote import promote_latest, report_missing_parts
from starmill.landing.retention import (
    RETENTION_DAYS,
    RetentionPolicy,
    age_out_promoted,
    clean_landing,
)
from starmill.landing.validate import validate_batches
from starmill.tables.warehouse import Warehouse


class DailyReport(NamedTuple):
    """Landing zone validation errors and the retention results for each batch and promoted file."""

    problems: DataFrame
    partless_batches: Findings | None
    batches: DataFrame
    files: DataFrame


def run_daily(
    lake: Lake,
    warehouse: Warehouse,
    specs: Iterable[TableSpec],
    now: datetime,
    policy: RetentionPolicy = RetentionPolicy(),
    retention_days: int = RETENTION_DAYS,
) -> DailyReport:
    """Run the daily pipeline from a single landing zone listing. Validation errors are reported but are not fatal.

    Cleanup and archiving run only after every merge succeeds. All steps are safe to rerun after an interruption.
    """
    batch_listing = list_batches(lake)
    _, errors_df = validate_batches(batch_listing)
    missing_parts = report_missing_parts(summarize_batches(batch_listing))
    promote_latest(lake, batch_listing)
    ingest_tables(
        lake, warehouse, specs, add_columns=True, snapshot_day=f"{now:%Y%m%d}"
    )
    cleanup_df = clean_landing(lake, now, policy, contents=batch_listing)
    return DailyReport(
        errors_df,
        missing_parts,
        cleanup_df,
        age_out_promoted(lake, now, retention_days),
    )
