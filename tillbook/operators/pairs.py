"""Exact item co-occurrence counts that avoid generating every pair in a large group.

Groups up to a fixed size are paired directly, which bounds the work per row. Larger groups rely on
the minimum support of two groups per pair. Each item is excluded from the largest group containing
it, its *home* group. A pair loses at most one group this way, so every qualifying pair is still
generated, and a single lookup corrects its count. The largest group is never paired, and the second
largest is paired only where it overlaps the first, where every pair qualifies anyway.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.groups import hide_partitioning, join_aggregate
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import materialize

# Maximum number of a group's rows to collect into a single array.
CHUNK_SIZE = 256


def co_occurrences(memberships: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Find item pairs sharing at least two groups, from ``(group, item)`` rows that may repeat.

    Returns ``item_a < item_b`` with the number of groups containing both items (``groups_both``),
    each item (``groups_a``, ``groups_b``) and any item (``all_groups``).
    """
    memberships = materialize(memberships)
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    group_count, max_size = group_sizes.agg(F.count("*"), F.max("size")).first()

    if (max_size or 0) <= chunk_size:
        pairs = _count_pairs(_direct_pairs(memberships))
    else:
        wide_groups = materialize(group_sizes.filter(F.col("size") > chunk_size))
        pairs = _count_around_wide_groups(memberships, wide_groups, chunk_size)

    pairs = pairs.filter(F.col("groups_both") >= 2)
    item_supports = memberships.groupBy("item").agg(F.count_distinct("group"))
    for side in "ab":
        support = item_supports.toDF(f"item_{side}", f"groups_{side}")
        pairs = join_aggregate(pairs, support, [f"item_{side}"])
    return pairs.withColumn("all_groups", F.lit(group_count))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("groups_both"))


def _direct_pairs(memberships: DataFrame) -> DataFrame:
    """Generate all item pairs for groups known to fit in a single chunk."""
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return (
        memberships.groupBy("group")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select("items", F.posexplode("items").alias("place", "item_a"))
        .select("item_a", F.explode(later_items).alias("item_b"))
    )


def _count_around_wide_groups(
    memberships: DataFrame, wide_groups: DataFrame, chunk_size: int
) -> DataFrame:
    narrow_members = hide_partitioning(
        memberships.join(wide_groups, "group", "left_anti"), ["group"]
    )
    wide_members = materialize(
        hide_partitioning(memberships.join(wide_groups, "group"), ["group"]).distinct()
    )
    home_groups = wide_members.groupBy("item").agg(
        F.max(F.struct("size", "group")).alias("home")
    )
    remaining_members = join_aggregate(wide_members, home_groups, ["item"]).filter(
        "group <> home.group"
    )
    pair_counts = _count_pairs(
        _direct_pairs(narrow_members).unionByName(
            _chunked_pairs(remaining_members, chunk_size)
        )
    )

    # An item's home is its largest group, so only the smaller home can be missing from a pair count.
    for side in "ab":
        home_group = home_groups.toDF(f"item_{side}", f"home_{side}")
        pair_counts = join_aggregate(pair_counts, home_group, [f"item_{side}"], "left")
    home_a, home_b = F.col("home_a"), F.col("home_b")
    smaller_home = F.when(home_a < home_b, home_a).when(home_a >= home_b, home_b)
    other_item = F.when(home_a < home_b, F.col("item_b")).otherwise(F.col("item_a"))
    correction = F.col("size").isNotNull().cast("int")
    return (
        pair_counts.withColumns({"group": smaller_home["group"], "item": other_item})
        .join(wide_members, ["group", "item"], "left")
        .select(
            "item_a", "item_b", (F.col("groups_both") + correction).alias("groups_both")
        )
    )


def _chunked_pairs(members: DataFrame, chunk_size: int) -> DataFrame:
    """Pair the remaining items of the wide groups, distributing chunk pairs across all tasks."""
    chunks = (
        members.withColumn("chunks", F.ceil(F.col("size") / chunk_size))
        .groupBy(
            "group",
            "chunks",
            F.pmod(F.xxhash64("item"), F.col("chunks")).alias("chunk"),
        )
        .agg(F.collect_list("item").alias("items"))
    )
    chunk = F.col("chunk")
    last_chunk = F.col("chunks") - 1
    lower = chunks.select(
        "group", chunk, F.explode(F.sequence(chunk, last_chunk)), "items"
    )
    upper = chunks.select(
        "group", F.explode(F.sequence(F.lit(0), chunk)), chunk, "items"
    )
    join_keys = ["group", "lower", "upper"]
    return (
        lower.toDF(*join_keys, "lower_items")
        .join(upper.toDF(*join_keys, "upper_items"), join_keys)
        .repartition(get_shuffle_partitions(members.sparkSession), *join_keys)
        .withColumn("one", F.explode("lower_items"))
        .withColumn("other", F.explode("upper_items"))
        .filter((F.col("lower") < F.col("upper")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
    )
