"""Near-duplicate detection using an exact Jaccard self-join with grouped prefixes (Bouros, Ge and Mamoulis, 2012).

Shingles are sorted by ascending frequency. Two sets can meet the similarity threshold only if their prefixes, the
first `size - ceil(threshold * size) + 1` shingles in that order, intersect. Documents with the same size and prefix
form a group. Group pairs are pruned by prefix, size and positional filters, then expanded into member pairs, which
are verified against their full sets.

A third of a corpus may be near duplicates of one text, so pairs already known to be connected are never generated.
Each pass verifies candidates only against leaders and merges the resulting connected components. The final pass
verifies all candidate pairs that are still in different components. The result is identical to that of the full join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from starmill.llm.frames import (
    Workspace,
    digest,
    document_id,
    document_text,
    skew_join_with_counts,
    keep,
)
from starmill.llm.shingles import sample_shingles, build_shingle_sets
from starmill.llm.skip_lists import SkipLists
from starmill.operators.components import connected_components

# Stop leader passes when at most this many pairs per posting remain, or when a pass prunes less than 25% of them.
_PAIRS_PER_POSTING = 8
_SHRINKAGE_THRESHOLD = 0.75
_POSTINGS_PER_TILE = 500
_ELIGIBLE_DOC_FILTER = "doc_id IS NOT NULL AND size > 0"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`%."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "need at least one word per shingle, and a percentage from 1 to 100"
            )

    def prefix_length(self, size: Column) -> Column:
        return size - call_function("div", self.percent * size + 99, lit(100)) + 1

    def reached_by(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def is_early(self, suffix_length: Column, size: Column) -> Column:
        """Check whether a set's remaining `suffix_length` shingles are enough to match a set at least as large.

        This holds for the smaller set of every matching pair at their first common shingle, so two non-early
        postings never need to be compared.
        """
        return self.reached_by(suffix_length, size, size)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles` and `component_id` for each row.

    `component_id` is the smallest id in the document's connected component, including its own.

    Full texts are compared using 64-bit shingle hashes, and the threshold is inclusive. A text that is null or has
    no words has no shingles and never matches. Rows that share an id form one node, which can match through any of
    their texts. Rows with a null id are excluded from matching and get a null component. Empty input returns no
    rows, and other columns are ignored.
    """
    texts = docs.select(document_id(), document_text())
    with Workspace(docs.sparkSession, "jaccard") as work:
        # Sample at 1.5 times the fraction of unique shingles that a matching document can have (floored at 10%).
        samples = work.store(
            sample_shingles(
                texts, similarity.words, 1.5 * max(100 - similarity.percent, 10) / 100
            )
        )
        sizes = work.store(samples.select("doc_id", col("size").alias("n_shingles")))
        isolated_docs = SkipLists(work.new_folder())
        isolated_docs.write(work.store(_find_isolated_docs(samples, similarity)))
        work.release(samples)
        all_sets = work.store(
            build_shingle_sets(texts, similarity.words, skip=isolated_docs).where(
                _ELIGIBLE_DOC_FILTER
            )
        )
        sets, duplicate_edges = _deduplicate_sets(all_sets, work)
        components = _find_components(
            _add_prefixes(sets, similarity, work), duplicate_edges, similarity, work
        )
        clustered = sizes.join(
            components, sizes["doc_id"] == components["node"], "left"
        )
        return keep(
            clustered.select(
                "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each component and rows with a null id, preserving all columns."""
    # Materialise the ids separately so Spark has accurate size statistics when deciding whether to shuffle the texts.
    duplicate_ids = keep(
        cluster_near_duplicates(docs, similarity)
        .where("component_id < doc_id")
        .select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_isolated_docs(samples: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_id` and `task` for documents whose prefix contains only shingles unique to that document.

    Only part of the hash range is sampled, which can cause false negatives but never false positives.
    """
    eligible = samples.where(_ELIGIBLE_DOC_FILTER)
    by_shingle = eligible.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    ).where("doc_id = last")
    combined = eligible.select("doc_id", "size", "task").unionByName(
        unique_shingles.select("doc_id"), allowMissingColumns=True
    )
    has_one_text = count("size") == 1
    has_unique_prefix = count_if(isnull("size")) >= similarity.prefix_length(
        F.max("size")
    )
    is_isolated = (has_one_text & has_unique_prefix).alias("is_loner")
    return (
        combined.groupBy("doc_id")
        .agg(F.max("task").alias("task"), is_isolated)
        .where("is_loner")
        .drop("is_loner")
    )


def _deduplicate_sets(
    all_sets: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets, each with a `set_no` and its smallest `doc_id`, and edges from duplicates to that id."""
    set_aggs = [first(name).alias(name) for name in ("size", "shingles")]
    sets = all_sets.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("count"), *set_aggs
    )
    sets = work.store(sets.withColumn("set_no", monotonically_increasing_id()))
    duplicate_edges = skew_join_with_counts(
        all_sets.select("digest", "doc_id"), sets.where("count > 1"), "digest"
    )
    duplicate_edges = work.store(
        duplicate_edges.where("doc_id != first").select("doc_id", "first")
    )
    work.release(all_sets)
    return (
        sets.selectExpr("set_no", "first AS doc_id", "size", "shingles"),
        duplicate_edges,
    )


def _add_prefixes(
    sets: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Add a `prefix` to each set, keep only the `shingles` shared with another set, and drop sets that cannot match.

    Shingles unique to a set sort first and never match, so they only count towards its `size`.
    As a result, texts generated from the same template get the same prefix.
    """
    occurrences = sets.select("set_no", explode("shingles").alias("shingle"))
    frequencies = work.store(occurrences.groupBy("shingle").count().where("count > 1"))
    shared = (
        skew_join_with_counts(occurrences, frequencies, "shingle")
        .repartition("set_no")
        .groupBy("set_no")
    )
    shared = shared.agg(collect_list(struct("count", "shingle")).alias("shared"))
    prefix_length = similarity.prefix_length(col("size")) - (
        col("size") - F.size("shared")
    )
    candidates = (
        shared.join(sets.drop("shingles"), "set_no")
        .withColumn("length", prefix_length.cast("int"))
        .where("length > 0")
    )
    sorted_sets = candidates.selectExpr(
        "set_no", "doc_id", "size", "length", "sort_array(shared).shingle AS shingles"
    )
    with_prefix = sorted_sets.withColumn(
        "prefix", expr("slice(shingles, 1, length)")
    ).drop("length")
    return work.store(
        with_prefix.withColumn("key", digest(struct("size", "prefix").cast("string")))
    )


def _group_sets(sets: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return the groups (`group`, `size`, `prefix`), each identified by its smallest `set_no`, and their members."""
    group_ids = work.store(
        sets.groupBy("key").agg(
            F.min("set_no").alias("group"), count("*").alias("count")
        )
    )
    members = skew_join_with_counts(
        sets.select("key", "set_no", "doc_id"), group_ids, "key"
    ).select("group", "set_no", "doc_id")
    groups = sets.select(col("set_no").alias("group"), "size", "prefix").join(
        group_ids, "group", "left_semi"
    )
    return work.store(groups), work.store(members)


def _find_components(
    sets: DataFrame,
    duplicate_edges: DataFrame,
    similarity: SimilarityConfig,
    work: Workspace,
) -> DataFrame:
    """Return `node` and `root` for each document whose id is not the smallest in its connected component."""

    def verify_and_merge(
        known_edges: DataFrame, pairs: DataFrame, candidate_sets: DataFrame
    ) -> DataFrame:
        return connected_components(
            known_edges.union(
                work.store(_verified(work.store(pairs), candidate_sets, similarity))
            )
        )

    groups, members = _group_sets(sets, work)
    # A cell holds the members of a group that share a component, identified by their smallest `set_no`. No edges are
    # known initially, so the first pass treats each group as one cell and allows any cell to be a leader.
    postings = _build_postings(
        groups.withColumns({"cell": col("group"), "component": col("group")}),
        similarity,
    )
    group_pairs = _generate_leader_pairs(
        postings.withColumn("in_minority", lit(True)), similarity, work
    )
    components = verify_and_merge(
        duplicate_edges,
        group_pairs.union(members.where("set_no != group").select("set_no", "group")),
        sets,
    )
    prev_n_pairs = float("inf")
    while True:
        cells, cell_members = _build_cells(members, components, work)
        postings, n_postings, n_pairs = _contested(
            _build_postings(cells.join(groups, "group"), similarity), work
        )
        if not n_pairs:
            return components
        # Resolved cells never become candidates again, so restrict further work to the unresolved ones.
        postings = work.store(postings)
        cell_members = work.store(
            cell_members.join(postings.select("cell").distinct(), "cell", "left_semi")
        )
        sets = work.store(
            sets.join(cell_members, "set_no", "left_semi").select(
                "set_no", "doc_id", "size", "shingles"
            )
        )
        if (
            n_pairs <= _PAIRS_PER_POSTING * n_postings
            or n_pairs > _SHRINKAGE_THRESHOLD * prev_n_pairs
        ):
            return verify_and_merge(
                components,
                _expand_cell_pairs(
                    work.store(_generate_remaining_pairs(postings, similarity)),
                    cell_members,
                ),
                sets,
            )
        components = verify_and_merge(
            components, _generate_leader_pairs(postings, similarity, work), sets
        )
        members, prev_n_pairs = cell_members, n_pairs


def _build_cells(
    members: DataFrame, components: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Split groups by component, returning the cells (`cell`, `group`, `component`) and members with their `cell`."""
    assignments = members.join(
        components, members["doc_id"] == components["node"], "left"
    )
    cell_key_expr = "struct(`group`, coalesce(root, doc_id) AS component) AS place"
    assignments = work.store(
        assignments.selectExpr("group", "set_no", "doc_id", cell_key_expr)
    )
    cells = work.store(
        assignments.groupBy("place").agg(
            F.min("set_no").alias("cell"), count("*").alias("count")
        )
    )
    return cells.select("cell", "place.*"), skew_join_with_counts(
        assignments, cells, "place"
    ).drop("place", "count")


def _build_postings(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one row per cell and prefix shingle.

    `rest` is the suffix length: the number of shingles in the set from that shingle onwards.
    """
    n_unique = similarity.prefix_length(col("size")) - F.size("prefix")
    exploded = cells.select(
        "cell", "component", "size", n_unique.alias("private"), posexplode("prefix")
    )
    postings = exploded.selectExpr(
        "col AS shingle", "cell", "component", "size", "size - private - pos AS rest"
    )
    return postings.withColumn("early", similarity.is_early(col("rest"), col("size")))


def _contested(postings: DataFrame, work: Workspace) -> tuple[DataFrame, int, float]:
    """Return the postings of shingles that could connect two components, their count and an estimated pair count.

    `in_minority` flags postings outside the shingle's largest component; every unresolved pair has at least one.
    `list_length` is the length of the shingle's posting list.
    """
    postings = work.store(postings)
    component_counts = postings.groupBy("shingle", "component").agg(
        count("*").alias("n"), count_if("early").alias("n_early")
    )
    largest = F.max(struct("n", "component", "n_early")).alias("largest")
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.sum("n").alias("count"), F.sum("n_early").alias("n_early"), largest
    )
    shingle_stats = work.store(shingle_stats.where("largest.n < count AND n_early > 0"))
    pair_count_expr = "double(n_early - largest.n_early) * count + double(largest.n_early) * (count - largest.n)"
    n_postings, n_pairs = shingle_stats.selectExpr(
        "sum(count)", f"sum({pair_count_expr})"
    ).first()
    extra_cols = [
        "component != largest.component AS in_minority",
        "count AS list_length",
    ]
    return (
        skew_join_with_counts(postings, shingle_stats, "shingle").selectExpr(
            *postings.columns, *extra_cols
        ),
        n_postings,
        n_pairs,
    )


def _positional_filter(similarity: SimilarityConfig) -> Column:
    """Build a predicate for cross-component pairs that can still meet the similarity threshold.

    At the first common shingle, the overlap is bounded by the shorter suffix. This subsumes the size filter.
    """
    can_match = similarity.reached_by(
        least("rest", "other.rest"), col("size"), col("other.size")
    )
    return can_match & (col("component") != col("other.component"))


def _generate_leader_pairs(
    postings: DataFrame, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Generate candidate pairs between each cell and the leaders of its shingles.

    A shingle's leader is the minority cell in which that shingle has the earliest relative position.
    """
    ranked_cell = struct(
        expr("-rest / size").alias("rank"), "cell", "component", "size", "rest"
    )
    leader = F.min(when(col("in_minority"), ranked_cell)).alias("other")
    leaders = work.store(
        postings.groupBy("shingle")
        .agg(leader, count("*").alias("count"))
        .where("count > 1")
    )
    pairs = skew_join_with_counts(postings, leaders, "shingle").where(
        _positional_filter(similarity)
    )
    return pairs.select("cell", col("other.cell").alias("other_cell")).distinct()


def _generate_remaining_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate all remaining candidate cell pairs.

    Each pair has an early posting and a minority posting, which may be the same one. Early minority postings are
    therefore joined to the whole posting list, and early majority postings only to non-early minority postings.
    Long posting lists are split into tiles to distribute them across tasks.
    """
    max_tiles = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tiles = least(ceil(col("list_length") / _POSTINGS_PER_TILE), lit(max_tiles))
    other = struct("cell", "component", "size", "rest").alias("other")
    tile_ids = explode(sequence(lit(0), n_tiles - 1)).alias("tile")
    early_postings = postings.where("early").select(
        "shingle", col("in_minority").alias("meets_all"), tile_ids, other
    )
    join_flags = expr(
        "explode(if(in_minority AND NOT early, array(true, false), array(true)))"
    )
    tiled_postings = postings.withColumn(
        "tile", pmod(F.hash("cell"), n_tiles)
    ).withColumn("meets_all", join_flags)
    dedup_filter = ~(col("in_minority") & col("early")) | (
        col("cell") < col("other.cell")
    )
    pairs = tiled_postings.join(early_postings, ["shingle", "meets_all", "tile"]).where(
        dedup_filter & _positional_filter(similarity)
    )
    return pairs.selectExpr(
        "least(cell, other.cell) AS cell", "greatest(cell, other.cell) AS other_cell"
    ).distinct()


def _expand_cell_pairs(cell_pairs: DataFrame, cell_members: DataFrame) -> DataFrame:
    other_members = cell_members.selectExpr(
        "cell AS other_cell", "set_no AS other_set_no"
    )
    return (
        cell_pairs.join(cell_members, "cell")
        .join(other_members, "other_cell")
        .select("set_no", "other_set_no")
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the document ids of the `set_no` pairs that meet the threshold. Both joins reuse one shuffle of `sets`."""
    candidates = pairs.toDF("a_no", "b_no")
    for side in "ab":
        candidates = candidates.join(
            sets.alias(side), expr(f"{side}_no = {side}.set_no")
        )
    overlap = F.size(array_intersect("a.shingles", "b.shingles")).cast("long")
    matches = candidates.where(
        similarity.reached_by(overlap, col("a.size"), col("b.size"))
    )
    return matches.selectExpr("a.doc_id", "b.doc_id AS other_doc_id")
