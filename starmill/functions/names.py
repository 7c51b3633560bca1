"""Quote column names, which come from file headers and may contain dots, spaces or backticks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return the column with this exact name. Column expressions are returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value
