"""Corpus row selection: sample groups of any size, and fetch the rows an operator selected."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.draws import SeededRandom
from tillbook.operators.groups import hide_partitioning
from tillbook.operators.lookup import join_lookup
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import materialize


def sample_per_group(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` distinct rows per ``key``, numbered from 1 in ``pick``.

    Each row's random value is derived from all its columns, so no id is needed. Groups are counted
    and downsampled before the window shuffle, so only a small multiple of ``size`` rows per group
    ever reaches a single task.
    """
    random_value = SeededRandom(seed, "group sample", *df.columns).fraction("order")
    counts = materialize(
        df.groupBy(key).agg(F.count_distinct(random_value).alias("_rows"))
    )
    window = Window.partitionBy(key).orderBy("_draw", F.xxhash64(*df.columns))
    return (
        join_lookup(df.withColumn("_draw", random_value), counts, key, "_draw")
        .filter(F.col("_draw") * F.col("_rows") < 2 * size + 16)
        .distinct()
        .select(*df.columns, F.row_number().over(window).alias("pick"))
        .filter(F.col("pick") <= size)
    )


def take_rows(
    df: DataFrame, key: Column, plan: DataFrame, in_order: bool = False
) -> DataFrame:
    """Return one copy of a matching row per position in ``plan`` (key, repeats, positions).

    ``repeats`` is the number of rows with that key. Only duplicate keys are shuffled for
    deduplication, one row per key per task, so other texts are shuffled no more than the join
    requires. If ``in_order`` is set, the copies are range-partitioned and sorted by position.
    """
    join_key, repeats, positions = (f"{name}_{uuid4().hex}" for name in plan.columns)
    plan = materialize(
        plan.toDF(join_key, repeats, positions).filter(F.size(positions) > 0)
    )
    unique_keys = plan.filter(F.col(repeats) == 1)
    duplicate_keys = plan.filter(F.col(repeats) > 1)
    keyed = df.withColumn(join_key, key)
    selected = keyed.join(unique_keys, join_key)
    if not duplicate_keys.isEmpty():
        repeated = hide_partitioning(
            keyed.join(materialize(duplicate_keys), join_key), [join_key]
        )
        selected = selected.unionByName(repeated.dropDuplicates([join_key]))
    copies = selected.withColumn(positions, F.explode(positions)).drop(
        join_key, repeats
    )
    if in_order:
        partitioned = copies.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), positions
        )
        copies = partitioned.sortWithinPartitions(positions)
    return copies.drop(positions)
