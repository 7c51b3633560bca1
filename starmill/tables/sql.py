"""DuckDB SQL equivalents of this package's queries, used to verify their results independently."""

from starmill.ingest.sql import KEYED_RECORDS, LATEST_FIRST_WINDOW

UPSERT_RAW_TABLE = f"""
    WITH stored AS (
        {KEYED_RECORDS} AND batch_id < '20250901' QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1
    ), loaded AS (
        {KEYED_RECORDS} AND batch_id >= '20250901' QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1
    )
    SELECT userid, movieid,
           if(loaded.batch_id IS NULL, stored.rating, loaded.rating) AS rating,
           if(loaded.batch_id IS NULL, stored.ts, loaded.ts) AS ts,
           CASE WHEN loaded.batch_id IS NULL THEN 'kept'
                WHEN stored.batch_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM stored FULL JOIN loaded USING (userid, movieid)
"""

REPLACE_BY_KEYS = """
    SELECT batch_id, run_date, file_name, record_no, userid, movieid, rating, ts
    FROM rating_records r
    WHERE batch_id >= '20251001' OR NOT EXISTS (
        SELECT 1 FROM rating_records n WHERE n.batch_id >= '20251001' AND n.userid IS NOT DISTINCT FROM r.userid)
"""

APPEND_WITH_AUDIT = """
    SELECT row_number() OVER (ORDER BY batch_id, file_name, record_no) AS id, userid, movieid, rating,
           if(batch_id < '20250901', TIMESTAMP '2025-09-01', TIMESTAMP '2025-11-01') AS created_at
    FROM rating_records
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating IS NOT NULL
"""

RATINGS_AS_OF_AUGUST = f"""
    SELECT userid, movieid, rating, ts FROM ({KEYED_RECORDS}) WHERE run_date <= '20250831'
    QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1
"""

RATINGS_AS_OF_OCTOBER = f"""
    SELECT userid, movieid, rating, ts FROM ({KEYED_RECORDS}) WHERE run_date <= '20251031'
    QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1
"""

SNAPSHOT_EXPORT = f"""
    SELECT '20250831' AS snapshot_date, * FROM ({RATINGS_AS_OF_AUGUST})
    UNION ALL
    SELECT '20251031', * FROM ({RATINGS_AS_OF_OCTOBER})
"""

SNAPSHOT_CHANGES = f"""
    SELECT userid, movieid,
           CASE WHEN a.userid IS NULL THEN 'inserted' WHEN b.userid IS NULL THEN 'deleted' ELSE 'changed' END AS change,
           CASE WHEN change = 'changed' THEN concat_ws(',',
               CASE WHEN a.rating IS DISTINCT FROM b.rating THEN 'rating' END,
               CASE WHEN a.ts IS DISTINCT FROM b.ts THEN 'ts' END)
           END AS changed_columns
    FROM ({RATINGS_AS_OF_AUGUST}) a FULL JOIN ({RATINGS_AS_OF_OCTOBER}) b USING (userid, movieid)
    WHERE changed_columns IS DISTINCT FROM ''
"""

MATERIALIZE_MODELS = """
    WITH stacked AS (
        SELECT salesorderid, billtoaddressid AS addressid, onlineorderflag FROM salesorderheader
        UNION ALL
        SELECT salesorderid, shiptoaddressid, onlineorderflag FROM salesorderheader
    )
    SELECT 'order_addresses' AS model, 'marts' AS schema_name, * FROM stacked WHERE addressid IS NOT NULL
    UNION ALL
    SELECT 'online_addresses', 'main_models', * FROM stacked WHERE addressid IS NOT NULL AND onlineorderflag
"""
