"""DuckDB SQL equivalents of this package's queries, used to verify their results independently."""

# Casting a blob to text escapes every backslash and every byte outside printable ASCII as \xHH.
FILE_PROFILE = r"""
    SELECT file_path, octet_length(file_bytes) AS size, md5(file_bytes) AS md5,
           greatest(len(lines) - (lines[-1] = '')::INT - 1, 0) AS row_count
    FROM (SELECT *, regexp_split_to_array(file_bytes::VARCHAR, '\\x0D\\x0A|\\x0A|\\x0D') AS lines FROM lake_files)
    WHERE file_path NOT LIKE 'landing/%' AND file_path NOT LIKE '%/'
"""

BATCHES = r"""
    WITH members AS (
        SELECT file_bytes, unnest(regexp_extract(
            file_path, '^(landing/namespace=([^/]*)/table=([^/]*)/run_date=([^/]*)/batch_id=([^/]*))/(.*)$',
            ['batch_path', 'namespace', 'table_name', 'run_date', 'batch_id', 'member']))
        FROM lake_files
    )
    SELECT batch_path, namespace, table_name, run_date, batch_id,
           CASE WHEN regexp_full_match(run_date, '[0-9]{8}') THEN try_strptime(run_date, '%Y%m%d')::DATE END AS run_day,
           count(*) FILTER (is_data) AS data_files,
           coalesce(sum(octet_length(file_bytes)) FILTER (is_data), 0)::BIGINT AS data_bytes,
           bool_or(member LIKE 'parts/%') AS has_parts,
           any_value(file_bytes) FILTER (member = 'manifest.json') AS manifest
    FROM (SELECT *, regexp_full_match(member, 'parts/[^/]*\.csv(\.gz)?') AS is_data FROM members)
    WHERE batch_path <> '' AND batch_id NOT LIKE '%.tmp' AND batch_id NOT LIKE '%.bak'
    GROUP BY ALL
"""

BATCH_CATALOG = f"""
    SELECT namespace, table_name, run_date, batch_id, run_day,
           row_number() OVER (PARTITION BY namespace, table_name ORDER BY run_date, batch_id) AS position,
           data_files, data_bytes, manifest IS NOT NULL AS has_manifest
    FROM ({BATCHES})
"""

BATCH_RESOLVE = f"""
    SELECT namespace, table_name, run_date, max(batch_id) AS batch_id, count(*) AS candidates,
           rank() OVER (PARTITION BY namespace, table_name ORDER BY run_date DESC) = 1 AS is_default
    FROM ({BATCHES})
    GROUP BY namespace, table_name, run_date
"""

LANDING_RETENTION_PLAN = f"""
    SELECT namespace, table_name, run_date, batch_id, is_protected,
           CASE WHEN run_day IS NULL THEN 'skip'
                WHEN run_date <= '20250803' AND NOT is_protected THEN 'delete'
                WHEN run_date <= '20250902' THEN 'compress' ELSE 'keep' END AS action
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY namespace, table_name ORDER BY run_date DESC, batch_id DESC) <= 3 AS is_protected
        FROM ({BATCHES}))
"""

LANDING_VALIDATE = f"""
    WITH parsed AS (
        SELECT *, try_cast(try(decode(manifest)) AS JSON) AS document FROM ({BATCHES})
    ), checked AS (
        SELECT *, CASE WHEN manifest IS NULL THEN 'manifest_missing'
                       WHEN NOT has_parts THEN 'parts_missing'
                       WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'manifest_broken' END AS fatal
        FROM parsed
    )
    SELECT batch_path, fatal AS problem, '' AS detail FROM checked WHERE fatal IS NOT NULL
    UNION ALL
    SELECT batch_path, 'no_csv', '' FROM checked WHERE fatal IS NULL AND data_files = 0
    UNION ALL
    SELECT batch_path, 'key_missing', wanted
    FROM (SELECT *, unnest(['namespace', 'table', 'run_date', 'batch_id', 'files']) AS wanted FROM checked)
    WHERE fatal IS NULL AND NOT list_contains(json_keys(document), wanted)
"""

PROMOTED_FILE_RETENTION = r"""
    SELECT file_path, if(modified_at < TIMESTAMP '2025-09-02 12:00:00', 'archive', 'keep') AS action,
           if(action = 'archive', regexp_replace(file_path, '^[^/]*', 'archive'), file_path) AS final_path,
           octet_length(file_bytes) AS size
    FROM lake_files
    WHERE regexp_full_match(file_path, 'db_ingestion/.*/.*\.csv')
"""

LANDING_FRESHNESS = f"""
    SELECT namespace, table_name, count(*) AS batches, max(run_day) FILTER (data_bytes > 0) AS last_run_day,
           (DATE '2025-11-01' - last_run_day)::INT AS days_stale, count(*) FILTER (delay > 0) AS late_batches,
           coalesce(max(delay) FILTER (delay > 0), 0)::INT AS longest_delay_days
    FROM (SELECT *, try_strptime(batch_id[:8], '%Y%m%d')::DATE - run_day AS delay FROM ({BATCHES}))
    GROUP BY namespace, table_name
"""
