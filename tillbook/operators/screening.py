"""Look up a set of keys in a much larger table without shuffling the whole table.

Spark broadcasts small key sets automatically. For larger ones, the optimizer can build a runtime
Bloom filter and apply it in the large table's scan, so that only candidate matches are shuffled. By
default it does so only for sets small enough to broadcast; this module sizes the filter for the
actual key count. The subsequent join is exact, so the filter affects performance but never results.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import temporary_settings
from tillbook.sources.scratch import materialize

# Ten bits per key gives a false positive rate of about 1%. The filter is sent to every task, so it
# is capped at 32 MiB; above 27 million keys the false positive rate rises instead.
_BITS_PER_KEY, _MAX_BITS = 10, 2**28


def materialize_matches(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize the rows of ``df`` whose ``keys`` appear in the materialized ``keys_df``."""
    with bloom_filters(df.sparkSession, keys_df.count()):
        return materialize(null_safe_semi_join(df, keys_df, keys))


def null_safe_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a null-safe semi join whose plan is eligible for ``bloom_filters``."""
    # Spark only builds a Bloom filter from a side with a predicate, so add an always-true one.
    filtered_keys = keys_df.filter(F.hash(*keys) >= -(2**31))
    return df.join(*composite_key_join_args(filtered_keys, keys), "left_semi")


def composite_key_join_args(
    right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the right side and condition to join on a key struct, using a single Bloom filter."""
    return right_df.select(F.struct(*keys).alias("_keys")), F.struct(*keys) == F.col(
        "_keys"
    )


def bloom_filters(spark: SparkSession, key_count: int) -> AbstractContextManager[None]:
    """Temporarily enable runtime Bloom filters for shuffle joins, sized for ``key_count`` keys."""
    num_items = max(key_count, 100)
    num_bits = min(_BITS_PER_KEY * num_items, _MAX_BITS)
    settings = {
        "enabled": "true",
        "creationSideThreshold": 2**62,
        "applicationSideScanSizeThreshold": 0,
        "expectedNumItems": num_items,
        "maxNumItems": num_items,
        "numBits": num_bits,
        "maxNumBits": num_bits,
    }
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    return temporary_settings(
        spark, {f"{prefix}.{name}": str(v) for name, v in settings.items()}
    )
