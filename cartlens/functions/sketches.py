"""Fixed-size, mergeable sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

from cartlens.functions import ColumnOrName, as_column

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    column = as_column(column)
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _REGISTER_BITS)
