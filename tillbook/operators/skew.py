"""Skew-aware joins between a large child table and a large parent table.

Adaptive query execution (AQE) detects skewed partitions by compressed size, and rows that share a
key compress very well. This module instead detects hot keys by row count, using a small sample of
the join key. Only hot keys are salted and have their parent rows replicated, so each table is still
shuffled once. With no hot keys it falls back to a regular join, which can use matching buckets.

Sampling only affects how evenly work is distributed, never the join result.

AQE also coalesces partitions by compressed size, and rows with few distinct keys take ten times
that space in a sort. Large tables are therefore joined using the full shuffle partition count.
"""

from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ordered import get_min_block_rows
from tillbook.session import get_shuffle_partitions
from tillbook.sources.buckets import is_bucketed_scan
from tillbook.sources.footers import may_exceed_row_count

# A row count that one task can join quickly, and the expected sample count for a key of that size.
_MIN_HOT_ROWS, _MIN_HOT_SAMPLES = 1_000_000, 100

# Caps the keys collected to the driver. Any other key has under 0.4% of the rows and isn't salted.
_MAX_HOT_KEYS = 256

# Salts hash to arbitrary partitions, so each salt covers only a fraction of a partition's rows.
_SALTS_PER_PARTITION = 8

_SALT = "_salt"
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def salted_join(
    df: DataFrame,
    parent: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Return ``df.join(parent, key, how)``, salting hot keys with a hash of ``row_id``.

    ``df`` is sampled and then read again, so it should be a stored table. If it is the result of
    another join, pass the stored table that its keys come from as ``sampled_from``. Null keys never
    match, but are salted like any other key when hot.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(
            f"a parent can be copied only in these joins: {', '.join(_JOIN_TYPES)}"
        )
    sample_source = df if sampled_from is None else sampled_from
    if not _is_large(sample_source):
        return df.join(parent, key, how)
    hot_key_salts = salts_by_hot_key(sample_source, key)
    if not hot_key_salts:
        return df.join(_pin_partition_count(parent, key), key, how)
    num_salts = _salt_count(F.col(key), hot_key_salts)
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64(row_id), num_salts).cast("int"))
    replicated = parent.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(
        _pin_partition_count(replicated, key, _SALT), [key, _SALT], how
    ).drop(_SALT)


def repartition_parent(parent: DataFrame, key: str, child: DataFrame) -> DataFrame:
    """Prepare ``parent`` for a join with the stored ``child`` table aggregated by ``key``.

    The aggregate has one row per key, so it needs no salting. If ``child`` is large, the aggregation
    and the join are pinned to the full shuffle partition count.
    """
    return _pin_partition_count(parent, key) if _is_large(child) else parent


def salts_by_hot_key(df: DataFrame, key: str) -> dict[object, int]:
    """Return salt counts for keys larger than an average shuffle partition, largest first.

    Salt counts are proportional to row counts, so the total is a few salts per partition.
    """
    spark = df.sparkSession
    min_hot_rows = get_min_block_rows(spark, _MIN_HOT_ROWS)
    if not may_exceed_row_count(df, min_hot_rows):
        return {}
    fraction = min(_MIN_HOT_SAMPLES / min_hot_rows, 1.0)
    key_counts = (
        df.select(F.col(key).alias("key"))
        .sample(fraction=fraction, seed=0)
        .rollup("key")
        .agg(F.count("*").alias("size"), F.grouping("key").alias("is_total"))
        .orderBy(F.desc("is_total"), F.desc("size"), "key")
        .take(1 + _MAX_HOT_KEYS)
    )
    avg_partition_size = sum(
        total.size for total in key_counts[:1]
    ) / get_shuffle_partitions(spark)
    return {
        row.key: ceil(_SALTS_PER_PARTITION * row.size / avg_partition_size)
        for row in key_counts[1:]
        if row.size > max(avg_partition_size, min_hot_rows * fraction)
    }


def _is_large(df: DataFrame) -> bool:
    return may_exceed_row_count(df, get_min_block_rows(df.sparkSession, _MIN_HOT_ROWS))


def _pin_partition_count(parent: DataFrame, *keys: str) -> DataFrame:
    """Repartition to an explicit count, which AQE won't coalesce and the other join side adopts.

    Pinning the parent avoids shuffling the child if the parent is broadcast. Buckets aren't
    coalesced either, so a bucketed parent is left unchanged unless the join is salted.
    """
    if _SALT not in keys and is_bucketed_scan(parent):
        return parent
    return parent.repartition(get_shuffle_partitions(parent.sparkSession), *keys)


def _salt_count(key: Column, hot_key_salts: dict[object, int]) -> Column:
    """Return a key's salt count. A hash set check skips the linear map lookup for non-hot keys."""
    num_salts = F.when(key.isNull(), hot_key_salts.get(None, 1))
    if non_null := {
        value: count for value, count in hot_key_salts.items() if value is not None
    }:
        salt_map = F.create_map(*map(F.lit, chain.from_iterable(non_null.items())))
        num_salts = num_salts.when(
            key.isin(list(non_null)), F.element_at(salt_map, key)
        )
    return num_salts.otherwise(1)
