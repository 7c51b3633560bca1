"""DuckDB SQL equivalents of this package's queries, used to verify their results independently."""

from starmill.ingest.sql import DEDUPE_LAST_WINS
from starmill.quality.sql import TEST_FAILURES, STAR_CTES

WAREHOUSE_BUILD = f"{STAR_CTES}, tests AS ({TEST_FAILURES})" + " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, count(*) AS row_count, {column_count} AS column_count,
           sum({revenue_expr})::DECIMAL(38,4) AS revenue,
           (SELECT count(*) FROM tests WHERE tests.model = '{model}' AND failures > 0) AS failed_tests
    FROM {model}"""
    for model, column_count, revenue_expr in (
        ("dim_product", 8, "NULL"),
        ("dim_address", 5, "NULL"),
        ("dim_customer", 6, "NULL"),
        ("dim_credit_card", 3, "NULL"),
        ("dim_order_status", 3, "NULL"),
        ("dim_date", 10, "NULL"),
        ("fct_sales", 12, "revenue"),
        ("obt_sales", 35, "revenue"),
    )
)

SNAPSHOT_RESTORE = f"""
    SELECT userid, movieid, rating, ts,
           (run_date >= (SELECT min(run_date) FROM rating_records WHERE batch_id[:8] > '20250930')) IS TRUE AS replayed
    FROM ({DEDUPE_LAST_WINS})
"""
