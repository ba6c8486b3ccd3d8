"""Lookup joins for skewed data, where a single join key may account for a third of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from tillbook.session import get_shuffle_partitions

# Maximum estimated size at which a lookup table is broadcast.
MAX_BROADCAST_BYTES_SETTING = "spark.tillbook.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES, _FIELD_BYTES = 40, 16
_FIXED_WIDTH_TYPES = (BooleanType, NumericType, TimestampType)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` on ``key`` with a null-safe inner or left join.

    The lookup table is broadcast if it is small enough. Otherwise ``df`` is salted by
    ``spread_by``, a column that varies within a key, and lookup rows are replicated per used salt.
    """
    spark = df.sparkSession
    max_bytes = int(
        spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES))
    )
    lookup_df = lookup_df.withColumnRenamed(key, "_key")
    keys_match = F.col(key).eqNullSafe(F.col("_key"))
    if _can_broadcast(lookup_df, max_bytes):
        return df.join(F.broadcast(lookup_df), keys_match, how).drop("_key")
    salt = F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(spark)))
    salted_keys = df.select(key, salt.alias("_salt")).distinct()
    salted_lookup = salted_keys.join(lookup_df, keys_match).drop(key)
    return df.join(salted_lookup, keys_match & (salt == F.col("_salt")), how).drop(
        "_key", "_salt"
    )


def _can_broadcast(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the estimated size of ``df`` is within ``max_bytes``.

    The row count comes from Parquet footers; only variable-width columns need a scan.
    """
    size_bytes = df.count() * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    if size_bytes <= max_bytes and variable_width_cols:
        size_bytes += (
            df.agg(
                F.sum(F.octet_length(F.to_json(F.struct(*variable_width_cols))))
            ).first()[0]
            or 0
        )
    return size_bytes <= max_bytes
