"""DuckDB SQL reference queries for independently verifying this package's results."""

LINKED_CUSTOMERS = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT customerid AS a, min(customerid) OVER (PARTITION BY creditcardid) AS b
        FROM salesorderheader WHERE customerid IS NOT NULL AND creditcardid IS NOT NULL
    ), both_ways AS (
        SELECT a, b FROM links UNION SELECT b, a FROM links
    ), reached (customerid, origin) AS (
        SELECT DISTINCT customerid, customerid FROM salesorderheader
        WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT a FROM links WHERE b < a)
        UNION
        SELECT b, origin FROM reached JOIN both_ways ON a = customerid WHERE b > origin
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT customerid, min(origin) AS group_id FROM reached GROUP BY customerid)
"""
