"""Leaving documents out of a second pass over a table, without shuffling its texts or broadcasting their ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from starmill.runtime import for_each_row
from starmill.storage import Folder


@dataclass(frozen=True)
class SkipLists:
    """Document ids in a shared folder, filed under the task that read them, so no list outgrows one task's input.

    If the second pass deals the rows to other tasks than the first, some listed documents are not skipped. So
    skipping may only ever save work, and never decide a result.
    """

    folder: Folder

    def write(self, ids: DataFrame) -> None:
        """File each `doc_id` under its `task`. A list appears only when whole, so a lost task can run again."""

        def write_list(row: dict) -> None:
            with self.folder.create(_file_name(row["task"])) as file:
                file.write(np.array(row["ids"], "<i8").tobytes())

        for_each_row(
            ids.groupBy("task").agg(collect_list("doc_id").alias("ids")), write_list
        )

    def unlisted(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Inside a task: the rows whose `doc_id` is not on its list."""
        name = _file_name(TaskContext.get().partitionId())
        content = b""
        if self.folder.exists(name):
            with self.folder.open(name) as file:
                content = file.read()
        listed = pa.array(np.frombuffer(content, "<i8"))
        return (
            batch.filter(pc.invert(pc.is_in(batch["doc_id"], listed)))
            for batch in batches
        )


def _file_name(task: int) -> str:
    return f"task-{task:06d}.ids"
