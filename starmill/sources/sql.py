"""DuckDB SQL equivalents of this package's queries, used to verify their results independently."""

DATABASE_ROUND_TRIP = """
    SELECT salesorderid, customerid, orderdate, status, onlineorderflag, totaldue, accountnumber FROM salesorderheader
"""
