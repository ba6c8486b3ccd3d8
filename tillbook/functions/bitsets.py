"""Exact distinct counts of longs, using one 64-bit bitmap per bucket of 64 consecutive values.

Sequential IDs are mostly contiguous, so grouping by bucket shuffles a fraction of the rows. Spark's
built-in bitmaps take 4 KB per group, which is too much for sparse values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOG2_WORD_SIZE = 6


def bitmap_bucket(column: str) -> Column:
    """Return the bucket number to use as the grouping key, or null for null input."""
    return F.shiftright(column, _LOG2_WORD_SIZE)


def count_distinct_in_bucket(column: str) -> Column:
    """Count the distinct non-null values in an aggregation grouped by ``bitmap_bucket``."""
    bit_position = F.col(column).bitwiseAND(2**_LOG2_WORD_SIZE - 1).cast("int")
    bitmap = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_position))
    return F.zeroifnull(F.bit_count(bitmap))
