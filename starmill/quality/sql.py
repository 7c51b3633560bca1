"""DuckDB SQL equivalents of this package's queries, used to verify their results independently."""

from starmill.ingest.sql import DEDUPE_LAST_WINS
from starmill.marts import sql as marts
from starmill.tables.sql import RATINGS_AS_OF_AUGUST

STAR_CTES = f"""
    WITH dim_product AS ({marts.DIM_PRODUCT}), dim_address AS ({marts.DIM_ADDRESS}),
         dim_customer AS ({marts.DIM_CUSTOMER}), dim_credit_card AS ({marts.DIM_CREDIT_CARD}),
         dim_order_status AS ({marts.DIM_ORDER_STATUS}), dim_date AS ({marts.DIM_DATE}),
         fct_sales AS ({marts.FCT_SALES}), obt_sales AS ({marts.OBT_SALES})
"""

# Maps each model to (columns tested for unique and not_null, columns tested for not_null only).
_TESTED_COLUMNS = {
    "dim_address": ("address_key addressid", ""),
    "dim_credit_card": ("creditcardid", "creditcard_key cardtype"),
    "dim_customer": ("customer_key customerid", ""),
    "dim_date": ("date_key date_day", ""),
    "dim_order_status": ("order_status_key order_status", ""),
    "dim_product": ("product_key productid", "product_name"),
    "fct_sales": (
        "sales_key",
        """salesorderid salesorderdetailid unitprice orderqty
           product_key customer_key creditcard_key ship_address_key order_date_key order_status_key""",
    ),
    "obt_sales": ("sales_key", "salesorderid salesorderdetailid unitprice orderqty"),
}

TEST_FAILURES = " UNION ALL ".join(
    [
        f"""SELECT '{model}' AS model, '{name}' AS column_name, 'not_null' AS test, count(*) - count({name}) AS failures
            FROM {model}"""
        for model, column_groups in _TESTED_COLUMNS.items()
        for name in " ".join(column_groups).split()
    ]
    + [
        f"""SELECT '{model}', '{name}', 'unique', count(*)
            FROM (SELECT 1 FROM {model} GROUP BY {name} HAVING count({name}) > 1)"""
        for model, (keys, _) in _TESTED_COLUMNS.items()
        for name in keys.split()
    ]
)

CHECK_SUITE = f"{STAR_CTES} SELECT *, failures = 0 AS passed FROM ({TEST_FAILURES})"

CHECK_NOT_NULL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, salesorderid, salesorderdetailid, modifieddate
        FROM salesorderdetail WHERE {name} IS NULL"""
    for name in ("salesorderid", "productid", "orderqty", "unitprice")
)

CHECK_UNIQUE = f"SELECT sales_key, count(*) AS n_records FROM ({marts.FCT_SALES}) GROUP BY ALL HAVING count(*) > 1"

CHECK_RELATIONSHIPS = STAR_CTES + " UNION ALL ".join(
    f"""
    SELECT '{fact_key}' AS fact_key, count(*) AS fact_rows,
           count(*) FILTER (d.{key} IS NULL AND f.{fact_key} = {marts.NULL_SURROGATE_KEY}) AS unmatched_null,
           count(*) FILTER (d.{key} IS NULL AND f.{fact_key} <> {marts.NULL_SURROGATE_KEY}) AS unmatched_unknown,
           coalesce(sum(revenue) FILTER (d.{key} IS NULL), 0) AS unmatched_revenue
    FROM fct_sales f LEFT JOIN {dimension} d ON d.{key} = f.{fact_key}"""
    for fact_key, dimension, key in (
        ("product_key", "dim_product", "product_key"),
        ("customer_key", "dim_customer", "customer_key"),
        ("creditcard_key", "dim_credit_card", "creditcard_key"),
        ("ship_address_key", "dim_address", "address_key"),
        ("order_status_key", "dim_order_status", "order_status_key"),
        ("order_date_key", "dim_date", "date_key"),
    )
)

ORDER_TOTAL_RECONCILIATION = """
    WITH totals AS (
        SELECT salesorderid, count(*) AS line_count,
               sum(coalesce(round(unitprice * orderqty * (1 - coalesce(unitpricediscount, 0)), 4), 0)) AS lines_total
        FROM salesorderdetail GROUP BY ALL
    )
    SELECT coalesce(h.salesorderid, t.salesorderid) AS salesorderid,
           CASE WHEN h.salesorderid IS NULL THEN 'no_header' WHEN t.salesorderid IS NULL THEN 'no_lines'
                WHEN subtotal IS NULL OR abs(subtotal - lines_total) > 0.01 THEN 'mismatch' END AS problem,
           subtotal, lines_total, coalesce(line_count, 0) AS line_count
    FROM salesorderheader h FULL JOIN totals t ON t.salesorderid = h.salesorderid
    WHERE problem IS NOT NULL
"""

COMPARE_RELATIONS = f"""
    WITH a AS ({RATINGS_AS_OF_AUGUST}), b AS (SELECT userid, movieid, rating, ts FROM ({DEDUPE_LAST_WINS}))
    SELECT *, row_count / sum(row_count) OVER () AS share
    FROM (
        SELECT true AS in_a, true AS in_b, count(*) AS row_count FROM (FROM a INTERSECT FROM b)
        UNION ALL SELECT true, false, count(*) FROM (FROM a EXCEPT FROM b)
        UNION ALL SELECT false, true, count(*) FROM (FROM b EXCEPT FROM a))
    WHERE row_count > 0
"""

# Exact counts used to validate the approximate profile.
EXACT_RAW_PROFILE = " UNION ALL ".join(
    f"""
    SELECT run_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) FILTER (coalesce({name}, '') = '') AS missing_count,
           count(DISTINCT nullif({name}, '')) AS distinct_values
    FROM rating_records GROUP BY run_date"""
    for name in ("userid", "movieid", "rating", "ts")
)
