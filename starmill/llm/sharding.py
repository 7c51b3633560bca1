"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows whose key hash starts with the bucket's `depth`-bit prefix. Starting from a single bucket,
any bucket over the byte limit is split on the next bit. A shard can therefore be looked up from the key alone, and
only the shards that overflow change when the corpus grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from starmill.functions.names import column
from starmill.llm.frames import Workspace, keep, unique_column_name, write_table
from starmill.operators.ordering import rank_within_groups
from starmill.runtime import locate
from starmill.storage import Folder

SHARD_BYTES = 32 << 20

_HASH_BITS = 60
# Number of split levels whose bucket sizes are computed in one pass over the rows.
_BITS_PER_PASS = 12


def build_directory(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Return the non-empty buckets: `depth`, `prefix`, `n_docs`, `n_bytes` and `largest` (the maximum row size).

    Sizes are the UTF-8 byte length of `text`, or 0 for null. A bucket exceeds the limit only if all its rows have
    the same hash.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    with Workspace(docs.sparkSession, "directory") as workspace:
        rows = workspace.store(
            docs.select(_hash_key(key).alias("hash"), _text_bytes().alias("size"))
        )
        leaf_buckets = []
        for start_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
            buckets = workspace.store(_split_buckets(rows, start_depth, max_bytes))
            leaf_buckets.append(buckets.where("NOT splits").drop("splits"))
            oversized = buckets.where("splits")
            if oversized.isEmpty():
                break
            rows = rows.join(
                oversized,
                _hash_prefix(rows["hash"], start_depth + _BITS_PER_PASS)
                == oversized["prefix"],
                "left_semi",
            )
        return keep(reduce(DataFrame.union, leaf_buckets).hint("rebalance"))


def _split_buckets(rows: DataFrame, start_depth: int, max_bytes: int) -> DataFrame:
    """Split the buckets at `start_depth`, returning the leaf buckets and those to split again in the next pass."""
    end_depth = start_depth + _BITS_PER_PASS
    agg_exprs = [
        "sum(n_docs) AS n_docs",
        "sum(n_bytes) AS n_bytes",
        "max(largest) AS largest",
    ]
    agg_exprs = [
        *map(expr, agg_exprs),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]
    row_stats = rows.selectExpr(
        "1L AS n_docs",
        "size AS n_bytes",
        "size AS largest",
        "hash AS least",
        "hash AS greatest",
    )
    deepest_buckets = row_stats.groupBy(_hash_prefix(col("least"), end_depth)).agg(
        *agg_exprs
    )
    ancestors = deepest_buckets.withColumn(
        "depth", explode(sequence(lit(start_depth), lit(end_depth)))
    )
    tree = ancestors.groupBy(
        "depth", _hash_prefix(col("least"), col("depth")).alias("prefix")
    ).agg(*agg_exprs)
    tree = tree.withColumn(
        "splits", expr(f"n_bytes > {max_bytes} AND least != greatest")
    ).drop("least", "greatest")
    child_prefix_expr = "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
    children = tree.where("splits").selectExpr("depth + 1 AS depth", child_prefix_expr)
    reachable = tree.where(col("depth") == start_depth).unionByName(
        tree.join(children, ["depth", "prefix"], "left_semi")
    )
    return reachable.where(~col("splits") | (col("depth") == end_depth))


def assign_shards(
    docs: DataFrame, directory: DataFrame, max_bytes: int, key: str = "doc_id"
) -> DataFrame:
    """Return `shard` and `row` (a struct of all columns) for the rows that the directory was built from.

    A shard is named `b` followed by its prefix in binary. Rows with the same key cannot be split by hash, so if
    together they exceed the limit, they fill overflow pages `NAME-1`, `NAME-2` and so on. As a result, only a
    single-row shard can exceed the limit.
    """
    summary = directory.selectExpr(
        "count(*)", "max(depth)", f"any(n_bytes > {max_bytes} AND n_docs > 1)"
    ).first()
    n_buckets, global_depth, has_overflow = summary
    # Index slots by the global depth, capped so that a few deep buckets cannot create far more slots than buckets.
    slot_bits = min(global_depth or 0, n_buckets.bit_length() + 1)
    first_slot = (
        f"shiftright(shiftleft(prefix, {_HASH_BITS} - depth), {_HASH_BITS - slot_bits})"
    )
    slots = directory.selectExpr(
        f"explode(sequence({first_slot}, {first_slot} + shiftleft(1L, greatest({slot_bits} - depth, 0)) - 1)) AS slot",
        f"""named_struct(
                'depth', depth, 'prefix', prefix, 'shard', 'b' || lpad(bin(prefix), depth, '0'),
                'page_rows', if(n_bytes > {max_bytes}, greatest({max_bytes} div largest, 1), NULL)) AS bucket""",
    )
    slots = keep(slots.groupBy("slot").agg(collect_list("bucket").alias("buckets")))
    rows = docs.select(_hash_key(key).alias("hash"), struct("*").alias("row"))
    matching_bucket = F.filter(
        "buckets",
        lambda bucket: _hash_prefix(col("hash"), bucket["depth"]) == bucket["prefix"],
    )
    assigned = rows.join(
        slots, _hash_prefix(rows["hash"], slot_bits) == slots["slot"]
    ).select(inline(matching_bucket), "row")
    if not has_overflow:
        return assigned.select("shard", "row")
    overflow_rows = assigned.where("page_rows IS NOT NULL").withColumn(
        "content", xxhash64(to_json("row"))
    )
    overflow_rows = keep(
        overflow_rows.withColumn("serial", monotonically_increasing_id())
    )
    paged = rank_within_groups(overflow_rows, ["shard"], ["content", "serial"], "rank")
    paged = paged.selectExpr(
        "concat_ws('-', shard, nullif((rank - 1) div page_rows, 0)) AS shard", "row"
    )
    return assigned.where("page_rows IS NULL").select("shard", "row").union(paged)


def write_shards(
    docs: DataFrame,
    location: Folder | str,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
) -> None:
    """Write one Parquet file per shard under `shards/shard=NAME`, then write the `directory` table.

    Every row is written once, with all its columns. If the input already has a `shard` column, the partition column
    is named `shard_`. Null is treated as a regular key. Duplicate keys and rows overflow as described in
    `assign_shards`, and a text over the limit gets its own shard. An empty table produces no shards.
    """
    folder = locate(docs.sparkSession, location)
    directory = build_directory(docs, max_bytes, key)
    partition_col = unique_column_name(docs, "shard")
    sharded = assign_shards(docs, directory, max_bytes, key).repartition("shard")
    sharded = sharded.select("row.*", col("shard").alias(partition_col))
    sharded.write.partitionBy(partition_col).parquet(
        str(folder / "shards"), compression="zstd"
    )
    folder.write_bytes("schema.ddl", sharded.schema.toDDL().encode())
    write_table(directory, folder / "directory")


def read_shards(spark: SparkSession, location: Folder | str) -> DataFrame:
    """Read all rows, with the shard name as the last column. Filtering on that column prunes partitions."""
    folder = locate(spark, location)
    schema = StructType.fromDDL(folder.read_bytes("schema.ddl").decode())
    return spark.read.schema(schema).parquet(str(folder / "shards"))


def _hash_key(key: str) -> Column:
    return shiftrightunsigned(xxhash64(column(key).cast("string")), 64 - _HASH_BITS)


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _hash_prefix(hash_col: Column, depth: Column | int) -> Column:
    return call_function("shiftright", hash_col, lit(_HASH_BITS) - depth)
