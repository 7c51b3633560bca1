"""Streaming ingestion of weather payloads into an append-only table."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from starmill.ingest.weather import OBSERVATION_COLUMNS, flatten_payloads
from starmill.runtime import staged
from starmill.storage import Folder
from starmill.streaming.runner import MicroBatch, run_available_now
from starmill.tables.table import Table

logger = logging.getLogger(__name__)


def stream_observations(
    fetches: DataFrame,
    observations: Table,
    rejects: Table,
    checkpoint_dir: Folder | str,
) -> None:
    """Append valid payloads to `observations` and the rest, with a rejection reason, to `rejects`, exactly once."""
    run_available_now(
        flatten_payloads(fetches),
        partial(append_observations, observations, rejects),
        checkpoint_dir,
    )


def append_observations(
    observations: Table, rejects: Table, flattened: DataFrame, delivery: MicroBatch
) -> None:
    """Append one micro-batch to both tables, skipping any table that has already committed it."""
    with staged(flattened) as staged_df:
        if not delivery.is_in(observations):
            observations.append(
                staged_df.where("rejection IS NULL").select(
                    "fetch_id", *OBSERVATION_COLUMNS
                ),
                delivery.receipt,
            )
        if not delivery.is_in(rejects):
            rejected_df = staged_df.where("rejection IS NOT NULL").select(
                "fetch_id", "fetched_at", "rejection"
            )
            rejects.append(rejected_df, delivery.receipt)
            if rejected_count := rejected_df.count():
                logger.warning(
                    "%d payloads were rejected; see %s", rejected_count, rejects.folder
                )
