"""Fixed-size, mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values of a long column into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value, _LOG2_REGISTERS)


def distinct_estimate(sketch: Column, value_count: Column) -> Column:
    """Return the sketch's distinct count estimate, capped at the number of input values."""
    return F.least(F.hll_sketch_estimate(sketch), value_count)
