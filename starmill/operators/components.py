"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import join_summary
from starmill.runtime import create_scratch_folder, write_and_reload

# With Spark's default Arrow batch size, each task contracts one million edges at a time.
_BATCHES_PER_CONTRACTION = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Map each connected non-root `node` to its `root`, the minimum ID in its component.

    `links` is an edge list with two non-null integer columns. Runs until convergence, with the iteration count
    growing logarithmically in the longest path length. Each iteration is written to shared scratch storage.
    """
    scratch = create_scratch_folder(links.sparkSession, "components")
    links = links.toDF("a", "b").where("a != b")
    links = links.selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    )
    for iteration in count(1):
        links = write_and_reload(
            links.distinct().mapInArrow(
                _contract_partition, "node bigint, root bigint"
            ),
            scratch / f"pass-{iteration}",
        )
        scratch.remove(f"pass-{iteration - 1}")
        if _is_star_forest(links):
            break
        links = _small_star(_large_star(links))
    return links


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's higher-ID neighbours to the minimum ID among the node and its neighbours."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    joined_df = join_summary(links, min_neighbours, ["root"], "left")
    return joined_df.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the neighbour with the minimum ID."""
    min_neighbours = _find_min_neighbours(links)
    neighbour_links = (
        join_summary(links, min_neighbours, ["node"])
        .where("root != least")
        .select("root", "least")
    )
    return min_neighbours.union(neighbour_links).toDF("node", "root")


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: every node points to exactly one root, and no root points to another node."""
    endpoints = links.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, roots, members)"
    )
    node_stats = endpoints.groupBy("id").agg(
        F.sum("roots").alias("roots"), F.max("members").alias("members")
    )
    return node_stats.where("roots + members > 1").isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs over the same nodes to reduce the number of iterations."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        node_ids, node_indices = np.unique(endpoints, return_inverse=True)
        src, dst = np.split(node_indices, 2)
        parent = np.arange(len(node_ids))
        while (parent[src] != parent[dst]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        non_root_mask = node_ids[parent] != node_ids
        yield pa.record_batch(
            {"node": node_ids[non_root_mask], "root": node_ids[parent[non_root_mask]]}
        )
