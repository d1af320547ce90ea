"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate function: return a HyperLogLog sketch of the non-null values.

    Values are hashed first to support any data type and to count empty strings, which the sketch would ignore.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), REGISTER_BITS)
