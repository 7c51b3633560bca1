"""Problem reports that may be too large for a message. Each is stored in full and the message gives its location."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmill.runtime import get_shared_root, write_and_reload
from starmill.storage import Folder


@dataclass(frozen=True)
class Findings:
    """A full problem report, with its `rows` persisted as Parquet at `location`."""

    subject: str
    rows: DataFrame
    count: int
    first: str
    location: Folder

    @classmethod
    def store(cls, subject: str, df: DataFrame) -> Findings:
        """Write `df`, which must not be empty, to shared storage. Unlike scratch data, it persists after the run."""
        location = get_shared_root(df.sparkSession) / f"findings-{uuid.uuid4().hex}"
        df = write_and_reload(df, location).orderBy(*df.columns)
        return cls(
            subject,
            df,
            df.count(),
            ": ".join(str(value) for value in df.first() if value),
            location,
        )

    def __str__(self) -> str:
        return f"{self.first} (the first of {self.count} {self.subject}; all are listed in {self.location})"


def get_findings(error: BaseException) -> Findings | None:
    """Return the findings attached to an exception, if any."""
    return next((arg for arg in error.args if isinstance(arg, Findings)), None)
