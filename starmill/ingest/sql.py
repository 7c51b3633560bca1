"""DuckDB SQL equivalents of this package's queries, used to verify their results independently."""

LATEST_FIRST_WINDOW = """
    PARTITION BY userid, movieid ORDER BY run_date DESC, batch_id DESC, file_name DESC, record_no DESC
"""

KEYED_RECORDS = "SELECT * FROM rating_records WHERE userid <> '' AND movieid <> ''"

DEDUPE_LAST_WINS = f"""
    SELECT userid, movieid, rating, ts, run_date, batch_id, file_name, record_no
    FROM ({KEYED_RECORDS})
    QUALIFY row_number() OVER ({LATEST_FIRST_WINDOW}) = 1
"""

SUPERSEDED_RECORDS = f"""
    SELECT run_date, batch_id, file_name, record_no, userid, movieid, rating, ts,
           (rating IS DISTINCT FROM first_value(rating) OVER w)
               OR (ts IS DISTINCT FROM first_value(ts) OVER w) AS differs
    FROM ({KEYED_RECORDS})
    WINDOW w AS ({LATEST_FIRST_WINDOW})
    QUALIFY row_number() OVER w > 1
"""

BATCH_LOAD_AUDIT = f"""
    WITH last_in_batch AS (
        SELECT * FROM ({KEYED_RECORDS})
        QUALIFY row_number() OVER (
            PARTITION BY userid, movieid, run_date, batch_id ORDER BY file_name DESC, record_no DESC) = 1
    ), judged AS (
        SELECT batch_id, file_name, record_no,
               CASE WHEN row_number() OVER w = 1 THEN 'inserted'
                    WHEN (rating IS NOT DISTINCT FROM lag(rating) OVER w)
                     AND (ts IS NOT DISTINCT FROM lag(ts) OVER w) THEN 'unchanged'
                    ELSE 'changed' END AS outcome
        FROM last_in_batch
        WINDOW w AS (PARTITION BY userid, movieid ORDER BY run_date, batch_id)
    )
    SELECT run_date, batch_id, count(*) AS records,
           count(*) FILTER (coalesce(userid, '') = '' OR coalesce(movieid, '') = '') AS missing_key,
           count(*) FILTER (userid <> '' AND movieid <> '' AND outcome IS NULL) AS repeated,
           count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome = 'changed') AS changed,
           count(*) FILTER (outcome = 'unchanged') AS unchanged
    FROM rating_records LEFT JOIN judged USING (batch_id, file_name, record_no)
    GROUP BY run_date, batch_id
"""

VALID_OBSERVATIONS = """
    SELECT fetch_id, fetched_at,
           body ->> '$.location.name' AS city,
           try_cast(body ->> '$.current.temperature' AS DOUBLE) AS temperature,
           body ->> '$.current.weather_descriptions[0]' AS weather_descriptions,
           try_cast(body ->> '$.current.wind_speed' AS DOUBLE) AS wind_speed,
           try_strptime(body ->> '$.location.localtime', '%Y-%m-%d %H:%M') AS time,
           body ->> '$.location.utc_offset' AS utc_offset
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM weather_payloads)
    WHERE time IS NOT NULL
      AND length(body ->> '$.location.localtime') = 16
      AND json_array_length(body, '$.current.weather_descriptions') > 0
"""

# The weather log excluding `inserted_at`, which depends on the current time.
WEATHER_LOG = f"""
    SELECT row_number() OVER (ORDER BY fetched_at, fetch_id) AS id, * EXCLUDE (fetch_id, fetched_at)
    FROM ({VALID_OBSERVATIONS})
"""

WEATHER_REJECTS = f"""
    SELECT fetch_id, fetched_at,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN length(body ->> '$.location.localtime') = 16
                 AND try_strptime(body ->> '$.location.localtime', '%Y-%m-%d %H:%M') IS NOT NULL THEN 'no_description'
                ELSE 'no_local_time' END AS rejection
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM weather_payloads)
    ANTI JOIN ({VALID_OBSERVATIONS}) USING (fetch_id)
"""
