"""Exact deduplication using a three-stage aggregation to avoid skew from large duplicate groups.

Each task first reduces its own duplicates to one row per text. Those rows are aggregated by salted
digest, and the partial results are then merged across salts. The full text is part of the grouping
key at every stage, so the digest only speeds up comparisons and collisions can't affect the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.text import lower_ascii, text_or_empty
from tillbook.sources.scratch import materialize

# To limit join skew, each group is split into up to this many slices: one per bit of a long.
_SLICES = 64


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame, num_salts: int = 256, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` for every row of ``docs``.

    Texts of any length are duplicates if they match after ASCII lowercasing; null is treated as
    empty. ``keep_id`` is the largest ``doc_id`` in the group. Duplicate rows each count towards
    ``group_size`` and get the same result. A null ``doc_id`` is kept only if all ids in its group
    are null. Empty input produces empty output, and other columns are ignored.
    """
    normalized = docs.select(
        "doc_id",
        lower_ascii(text_or_empty()).alias("content"),
        F.pmod(F.hash("doc_id"), F.lit(_SLICES)).alias("slice"),
    ).withColumn("digest", digest(F.col("content")))
    aggregated = _aggregate_by_text(normalized, num_salts)

    # Join on the digest, adding the full text to the join key only if there is a hash collision.
    groups = materialize(aggregated.drop("content"))
    join_keys = ["digest", "slice"]
    if not groups.groupBy("digest").count().filter("count > 1").isEmpty():
        groups = aggregated
        join_keys = [*join_keys, "content"]

    used_slices = F.filter(
        F.lit(list(range(_SLICES))), lambda bit: F.bit_get("slices", bit) == 1
    )
    return normalized.join(
        groups.withColumn("slice", F.explode(used_slices)), join_keys
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def _aggregate_by_text(normalized: DataFrame, num_salts: int) -> DataFrame:
    """Return one row per distinct text.

    Salting by partition id lets map-side aggregation reduce each text to one row per task.
    """
    agg_exprs = [
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.bit_or("slices").alias("slices"),
    ]
    salted = normalized.select(
        "digest",
        "content",
        (F.spark_partition_id() % num_salts).alias("salt"),
        F.col("doc_id").alias("keep_id"),
        F.lit(1).alias("group_size"),
        F.expr("shiftleft(1L, slice)").alias("slices"),
    )
    partial_aggs = salted.groupBy("digest", "salt", "content").agg(*agg_exprs)
    return partial_aggs.groupBy("digest", "content").agg(*agg_exprs)
