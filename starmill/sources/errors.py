"""The exception for unreadable files, and its propagation from Spark tasks to the driver."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class BadFileError(Exception):
    """Raised when a file cannot be decompressed, decoded or parsed. The message identifies the file."""


@contextmanager
def surfacing_bad_files() -> Iterator[None]:
    """Unwrap and re-raise a `BadFileError` that caused a Spark job to fail."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(rf"{BadFileError.__name__}: (.*)", str(error))
        if match:
            raise BadFileError(match[1]) from error
        raise
