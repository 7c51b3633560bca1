"""Distributed listing of a directory tree as a DataFrame.

Spark's built-in file sources skip empty files, empty directories and names that start with `_` or `.`.
A data lake audit needs to see all of them.
"""

from __future__ import annotations

import math
import posixpath
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starmill.functions.paths import matches_glob
from starmill.operators.columns import union_by_name
from starmill.runtime import checkpoint, for_each_row, map_rows, parse_schema
from starmill.storage import Folder

# Predicate on (path, is_dir) that selects the paths to list. Excluded directories are not traversed.
PathFilter = Callable[[str, bool], bool]

_ENTRY_SCHEMA = "path string, name string, is_dir boolean, size bigint, modified_at timestamp_ntz, unlisted boolean"
_TOTALS_EXPRS = (
    "count(*) AS entries",
    "count_if(unlisted) AS unlisted",
    "count_if(NOT is_dir) AS files",
    "coalesce(sum(size), 0) AS bytes",
    "coalesce(max(size), 0) AS largest",
)

# Cost is estimated in bytes: opening a file is equivalent to reading _OPEN_COST_BYTES.
_OPEN_COST_BYTES = 12 << 10
_MIN_TASK_BYTES = 4 << 20
_MAX_TASK_BYTES = 128 << 20
_ENTRIES_PER_TASK = 20_000


@dataclass(frozen=True)
class FileSet:
    """Files and directories under `root`, one row each, with the size statistics used to partition them.

    `entries` initially has `path` (relative to `root`), `name`, `is_dir`, `size` and `modified_at` (UTC;
    null for directories). Keep `size` for operations that read whole files, and drop it for those that only
    open them. If `narrowed` is set, the statistics are upper bounds. All entries are under `folder`.
    """

    root: Folder
    entries: DataFrame
    count: int
    total_bytes: int
    largest_bytes: int
    narrowed: bool = False
    folder: str = ""

    @classmethod
    def measure(cls, root: Folder, entries: DataFrame) -> FileSet:
        size_expr = "size" if "size" in entries.columns else "0"
        totals = entries.selectExpr(
            "count(*)",
            f"coalesce(sum({size_expr}), 0)",
            f"coalesce(max({size_expr}), 0)",
        )
        return cls(root, entries, *totals.first())

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> FileSet:
        return replace(self, entries=func(self.entries), narrowed=True)

    def where(self, condition: Column | str) -> FileSet:
        return self.transform(lambda entries: entries.where(condition))

    def files(self, *patterns: str) -> FileSet:
        """Filter to files whose names match any of the glob patterns, excluding directories."""
        return self.where(~col("is_dir") & matches_glob("name", *patterns))

    def select(self, *expressions: str) -> FileSet:
        return replace(self, entries=self.entries.selectExpr(*expressions))

    def drop(self, *names: str) -> FileSet:
        return replace(self, entries=self.entries.drop(*names))

    def with_columns(self, **columns: Column) -> FileSet:
        return replace(self, entries=self.entries.withColumns(columns))

    def tightened(self) -> FileSet:
        """Recompute exact statistics if the upper bounds are large enough to justify a Spark job."""
        max_wave_bytes = self._cores * _MAX_TASK_BYTES
        return (
            FileSet.measure(self.root, self.entries)
            if self.narrowed and self._work > max_wave_bytes
            else self
        )

    def spread(self) -> DataFrame:
        """Repartition the entries according to their estimated processing cost."""
        cost_bytes = self.tightened()._work
        num_partitions = (
            math.ceil(
                cost_bytes
                / min(max(cost_bytes / self._cores, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
            )
            or 1
        )
        return (
            self.entries.repartition(num_partitions)
            if num_partitions > 1
            else self.entries.coalesce(num_partitions)
        )

    @property
    def _work(self) -> int:
        return self.count * _OPEN_COST_BYTES + (
            self.total_bytes if "size" in self.entries.columns else 0
        )

    @property
    def _cores(self) -> int:
        return self.entries.sparkSession.sparkContext.defaultParallelism

    def map(
        self, func: Callable[[Folder, dict], Iterable[dict]], result_schema: str
    ) -> DataFrame:
        """Return one row per result of `func(root, entry)`: the entry's columns, then those in `result_schema`."""
        root = self.root
        schema = StructType([*self.entries.schema, *parse_schema(result_schema)])
        return map_rows(
            self.spread(),
            lambda entry: (entry | result for result in func(root, entry)),
            schema,
        )

    def for_each(self, func: Callable[[Folder, dict], object]) -> None:
        """Eagerly run `func(root, entry)` on every entry. `func` must be idempotent."""
        for_each_row(self.spread(), partial(func, self.root))


def list_tree(
    spark: SparkSession,
    root: Folder,
    folder: str = "",
    *,
    depth: float = math.inf,
    keep: PathFilter | None = None,
    folders_per_walk: int = 500,
) -> FileSet:
    """Recursively list `folder` up to `depth` levels. The result is empty if the folder does not exist.

    Each walk lists at most `folders_per_walk` directories and returns the rest as pending. These are
    repartitioned for the next round, so a large subtree is never left to a single task. The result is
    checkpointed so that downstream steps see a consistent snapshot even if new files arrive.
    """
    walk = partial(_walk, root, _path_depth(folder) + depth, keep, folders_per_walk)
    # Start from an RDD of unknown size so that Spark does not estimate the listing, or the files' records, as tiny.
    pending_dirs = spark.createDataFrame(
        spark.sparkContext.parallelize([(folder,)], 1), parse_schema("path string")
    )
    listings, totals, parallelism = [], [], 1
    while True:
        listings.append(
            checkpoint(map_rows(pending_dirs, walk, parse_schema(_ENTRY_SCHEMA)))
        )
        totals += (
            listings[-1].coalesce(parallelism).selectExpr(*_TOTALS_EXPRS).collect()
        )
        if not totals[-1].unlisted:
            break
        parallelism = min(totals[-1].unlisted, spark.sparkContext.defaultParallelism)
        pending_dirs = (
            listings[-1].where("unlisted").select("path").repartition(parallelism)
        )
    num_partitions = sum(total.entries for total in totals) // _ENTRIES_PER_TASK + 1
    return FileSet(
        root,
        union_by_name(listings).drop("unlisted").coalesce(num_partitions),
        count=sum(total.files for total in totals),
        total_bytes=sum(total.bytes for total in totals),
        largest_bytes=max(total.largest for total in totals),
        folder=folder,
    )


def make_subtree_filter(*paths: str) -> PathFilter:
    """Return a filter that matches the given paths and their descendants."""
    prefixes = tuple(f"{path}/" for path in paths)
    return lambda path, _: f"{path}/".startswith(prefixes)


def _path_depth(path: str) -> int:
    return path.count("/") + 1 if path else 0


def _walk(
    root: Folder,
    last_level: float,
    keep: PathFilter | None,
    allowance: int,
    start: dict,
) -> Iterator[dict]:
    queue = deque([start["path"]])
    while queue:
        parent = queue.popleft()
        for child in root.children(parent):
            path = posixpath.join(parent, child.base_name)
            is_dir = not child.is_file
            if keep and not keep(path, is_dir):
                continue
            should_descend = is_dir and _path_depth(path) < last_level
            allowance -= should_descend
            if should_descend and allowance > 0:
                queue.append(path)
            yield {
                "path": path,
                "name": child.base_name,
                "is_dir": is_dir,
                "size": 0 if is_dir else child.size,
                "modified_at": None if is_dir else child.mtime_ns // 1000,
                "unlisted": should_descend and allowance <= 0,
            }
