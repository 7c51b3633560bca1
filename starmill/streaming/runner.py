"""Run a streaming query over all available data, applying each micro-batch to each table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.extracts import SCHEMAS
from starmill.storage import Folder
from starmill.tables.table import Table


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a stream. After a crash, Spark replays the same rows with the same batch ID."""

    stream: str
    number: int

    @property
    def receipt(self) -> dict[str, int]:
        """The table properties to commit atomically with this micro-batch's rows."""
        return {self.stream: self.number}

    def is_in(self, table: Table) -> bool:
        return table.version().properties.get(self.stream, -1) >= self.number


def read_inbox(spark: SparkSession, inbox: Folder | str, source: str) -> DataFrame:
    """Stream the Parquet files under `inbox` recursively, using the declared schema of `source`."""
    return (
        spark.readStream.schema(SCHEMAS[source])
        .option("recursiveFileLookup", True)
        .parquet(str(inbox))
    )


def run_available_now(
    stream: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], None],
    checkpoint_dir: Folder | str,
) -> None:
    """Call `handler` on each available micro-batch, then stop. Progress is saved in the shared `checkpoint_dir`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, MicroBatch(f"stream {stream_id}", batch_id))

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(checkpoint_dir)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
