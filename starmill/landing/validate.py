"""Validate batch structure and verify landed files against their manifests."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    expr,
    isnotnull,
    json_object_keys,
    lit,
    when,
)

from starmill.functions.documents import parse_json_object
from starmill.landing.catalog import distinct_parts, summarize_batches
from starmill.landing.lake import MANIFEST, PARTS
from starmill.landing.profile import profile_files
from starmill.runtime import checkpoint
from starmill.sources.listing import FileSet
from starmill.storage import Folder

logger = logging.getLogger(__name__)

# The top-level keys that every manifest must have.
REQUIRED_KEYS = ("namespace", "table", "run_date", "batch_id", "files")

_PROBLEMS_EXPR = """
    CASE
        WHEN NOT has_manifest THEN array(('manifest_missing', ''))
        WHEN NOT has_parts THEN array(('parts_missing', ''))
        WHEN absent_keys IS NULL THEN array(('manifest_broken', ''))
        ELSE transform(absent_keys, key -> ('key_missing' AS col1, key AS col2))
            || filter(array(('no_csv', '')), problem -> data_files = 0)
    END"""


def find_problems(contents: FileSet) -> DataFrame:
    """Return `batch_path`, `problem` and `detail` for each structural problem in a `list_batches` result.

    Validation of a batch stops at the first of: a missing manifest, a missing parts folder, or a manifest that is
    not a JSON object. Otherwise, each missing manifest key is reported, as is a batch with no CSV files.
    """
    keys = when(isnotnull("manifest"), json_object_keys("text"))
    missing_keys = array_except(lit(list(REQUIRED_KEYS)), keys).alias("absent_keys")
    batches = summarize_batches(contents).join(
        _read_manifests(contents).select("batch_path", missing_keys),
        "batch_path",
        "left",
    )
    return batches.selectExpr(
        "batch_path", f"inline({_PROBLEMS_EXPR}) AS (problem, detail)"
    )


def validate_batches(contents: FileSet) -> tuple[int, DataFrame]:
    """Eagerly validate the batches, log the problem count, and return the count and the problems."""
    problems = checkpoint(find_problems(contents))
    count = problems.count()
    logger.log(
        logging.WARNING if count else logging.INFO,
        "%d problems in the batches under %s",
        count,
        contents.root,
    )
    return count, problems


def verify_manifests(contents: FileSet) -> DataFrame:
    """Reconcile files with their manifests, marking each as `ok`, `changed`, `missing` or `extra`.

    The result also flags which stats differ. Batches whose manifest has no `files` list are skipped here and
    left to `find_problems`.
    """
    manifests = checkpoint(
        _read_manifests(contents)
        .selectExpr("batch_path", "manifest.files")
        .where("files IS NOT NULL")
    )
    expected_df = (
        manifests.selectExpr("batch_path", "explode(files) AS entry")
        .selectExpr(
            "batch_path",
            "inline(array(from_json(entry, 'path string, size bigint, md5 string, rows bigint')))",
        )
        .where("path IS NOT NULL")
        .selectExpr("batch_path", "path", "struct(size, md5, rows) AS listed")
    )
    parts = distinct_parts(contents).transform(
        lambda entries: entries.join(manifests, "batch_path", "left_semi")
    )
    actual_df = profile_files(
        parts.select("path", "size", "batch_path", "part_name"), unpack=True
    ).selectExpr(
        "batch_path",
        f"'{PARTS}/' || part_name AS path",
        "struct(content_size AS size, md5, row_count AS rows) AS found",
    )

    def build_mismatch_expr(field: str) -> str:
        return f"any(if(listed IS NULL OR found IS NULL, NULL, NOT listed.{field} <=> found.{field}))"

    status_expr = """
        CASE WHEN every(found IS NULL) THEN 'missing' WHEN every(listed IS NULL) THEN 'extra'
             WHEN every(listed = found) THEN 'ok' ELSE 'changed' END AS status"""
    return (
        expected_df.join(actual_df, ["batch_path", "path"], "full")
        .groupBy("batch_path", "path")
        .agg(
            expr(status_expr),
            expr(build_mismatch_expr("size")).alias("size_differs"),
            expr(build_mismatch_expr("md5")).alias("md5_differs"),
            expr(build_mismatch_expr("rows")).alias("rows_differ"),
        )
    )


def _read_manifests(contents: FileSet) -> DataFrame:
    """Read each manifest as raw `text` and a parsed `manifest`, which is null if the text is not a JSON object."""
    files = contents.where(f"member = '{MANIFEST}' AND NOT is_dir").select(
        "path", "batch_path"
    )
    return files.map(_read_text, "text string").withColumn(
        "manifest", parse_json_object("text", "files array<string>")
    )


def _read_text(root: Folder, file: dict) -> Iterator[dict]:
    try:
        yield {"text": root.read_bytes(file["path"]).decode()}
    except UnicodeDecodeError:
        yield {"text": None}
