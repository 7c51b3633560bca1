"""Tests for the size limit on Arrow batches sent to Python workers, using synthetic text."""

import pyarrow as pa
import pytest

from starmill.llm.frames import TEXT_BATCH_BYTES, map_texts


@pytest.mark.parametrize(
    "chosen", [None, 1 << 20], ids=["default", "chosen_by_the_owner"]
)
def test_batch_is_flushed_after_reaching_byte_limit(spark, configure, chosen):
    def count_batch_rows(batches):
        return (pa.record_batch({"n_rows": [len(batch)]}) for batch in batches)

    if chosen:
        configure({"spark.sql.execution.arrow.maxBytesPerBatch": str(chosen)})
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    batch_sizes = [
        row.n_rows
        for row in map_texts(texts_df, count_batch_rows, "n_rows long").collect()
    ]
    assert (
        sum(batch_sizes) == 200
        and max(batch_sizes) == (chosen or TEXT_BATCH_BYTES) // 100_000 + 1
    )
