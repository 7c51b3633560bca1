"""Extract attributes encoded in a lake's folder and file names."""

from __future__ import annotations

import fnmatch
import re

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_extract_all

from starmill.functions.names import ColumnOrName, column
from starmill.functions.text import matches


def path_attribute(path: ColumnOrName, key: str) -> Column:
    """Extract the string value of the first `key=value` path segment, or return null if there is none."""
    segment_pattern = f"(?:^|/){re.escape(key)}=([^/]*)"
    return get(regexp_extract_all(column(path), lit(segment_pattern)), 0)


def matches_glob(name: ColumnOrName, *patterns: str) -> Column:
    """Check whether a file name matches any glob pattern. Matching is case-sensitive and includes hidden files."""
    return matches(name, "|".join(fnmatch.translate(pattern) for pattern in patterns))
