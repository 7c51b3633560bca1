"""Aggregates shared by marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

from starmill.functions.names import ColumnOrName, column

# 2^14 registers give a standard error of 0.8% in 8 KB per group, and near-exact counts at low cardinality.
_SKETCH_BITS = 14


def money_total(amount: ColumnOrName) -> Column:
    """Sum amounts with four decimal places exactly, as decimal(38,4). Return null if all inputs are null."""
    return F.sum(column(amount)).cast("decimal(38,4)")


def estimated_distinct(value: ColumnOrName) -> Column:
    """Estimate the distinct count of non-null IDs or strings with HyperLogLog. Shuffles sketches, not values."""
    return hll_sketch_estimate(hll_sketch_agg(column(value), _SKETCH_BITS))
