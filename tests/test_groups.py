from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import collect_multiset, physical_plan
from tillbook.operators.claims import find_rejected_turns
from tillbook.operators.groups import (
    count_rows,
    join_aggregate,
    top_n_per_group,
    with_group_aggregates,
)
from tillbook.operators.lookup import MAX_BROADCAST_BYTES_SETTING, join_lookup
from tillbook.operators.pairs import co_occurrences
from tillbook.session import temporary_settings


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(30_000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key",
        "hash(id) % 9 AS score",
    )


def test_group_aggregates_match_window_aggregates(skewed):
    aggregates = {"total": (F.sum, "score"), "first": (F.min, "id")}
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", F.sum("score").over(window), F.min("id").over(window)
    )
    assert collect_multiset(
        with_group_aggregates(skewed, ["key"], "id", **aggregates)
    ) == collect_multiset(expected_df)


def test_top_n_per_group_matches_filtered_window_rank(skewed):
    df = skewed.dropna()
    window = Window.partitionBy("key").orderBy(F.desc("score"))
    ranked_df = df.withColumn("rank", F.rank().over(window))
    actual_df = top_n_per_group(df, ["key"], "score", 3, "rank")
    assert collect_multiset(actual_df, "id", "rank") == collect_multiset(
        ranked_df.filter("rank <= 3"), "id", "rank"
    )


def test_join_aggregate_splits_skewed_partition(spark, skewed):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with temporary_settings(spark, skew_join_settings):
        joined_df = join_aggregate(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 20_000
    assert "skew=true" in physical_plan(joined_df)


def test_count_rows_includes_empty_tables(spark):
    counts_df = count_rows({"some": spark.range(3), "none": spark.range(0)})
    assert collect_multiset(counts_df) == collect_multiset([("some", 3), ("none", 0)])


@pytest.mark.parametrize("chunk_size", [3, 8, 1_000])
def test_co_occurrences_match_brute_force_pair_counts(spark, chunk_size):
    rng = Random(3)
    sizes = [90, 60, 40, 40, 12, 12, *rng.choices(range(1, 7), k=60)]
    rows = [
        (group, rng.randrange(70))
        for group, size in enumerate(sizes)
        for _ in range(size)
    ]

    groups = [
        sorted({item for g, item in rows if g == group}) for group in range(len(sizes))
    ]
    support = Counter(item for items in groups for item in items)
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    expected = [
        (a, b, n, support[a], support[b], len(groups))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]

    actual_df = co_occurrences(
        spark.createDataFrame(rows, "group long, item long"), chunk_size
    )
    columns = ["item_a", "item_b", "groups_both", "groups_a", "groups_b", "all_groups"]
    assert collect_multiset(actual_df, *columns) == collect_multiset(expected)


def test_co_occurrences_avoid_pair_explosion_for_large_group(spark):
    """The large group has 20 billion pairs, far too many to enumerate during a test run."""
    large_df = spark.range(200_000).selectExpr("0L AS group", "id AS item")
    small_df = spark.range(2).selectExpr("1L AS group", "id AS item")
    actual_df = co_occurrences(large_df.union(small_df))
    assert collect_multiset(
        actual_df, "item_a", "item_b", "groups_both"
    ) == collect_multiset([(0, 1, 2)])


@pytest.mark.parametrize("claims_per_task", [40, 10_000])
def test_rejected_turns_match_sequential_reference(spark, claims_per_task):
    rng = Random(5)
    keys_by_turn = {("chain", turn): {f"k{turn}", f"k{turn + 1}"} for turn in range(50)}
    keys_by_turn |= {("crowd", turn): {"k0"} for turn in range(30)}
    keys_by_turn |= {
        ("mixed", turn): {f"k{rng.randrange(90)}" for _ in range(2)}
        for turn in range(60)
    }

    claimed_keys, expected = set(), []
    for (scope, turn), keys in sorted(keys_by_turn.items()):
        if claimed_keys & {(scope, key) for key in keys}:
            expected.append((scope, turn))
        else:
            claimed_keys |= {(scope, key) for key in keys}

    rows = [(*turn, key) for turn, keys in keys_by_turn.items() for key in keys]
    claims_df = spark.createDataFrame(rows, "scope string, turn long, key string")
    assert collect_multiset(
        find_rejected_turns(claims_df, claims_per_task)
    ) == collect_multiset(expected)


def test_short_conflict_chains_resolve_without_python_fallback(spark, monkeypatch):
    monkeypatch.delattr("tillbook.operators.claims._win_in_sequence")
    rows = [("a", 1, "x"), ("a", 2, "x"), ("a", 2, "y"), ("a", 3, "y"), ("a", 4, "x")]
    claims_df = spark.createDataFrame(rows, "scope string, turn long, key string")
    assert collect_multiset(find_rejected_turns(claims_df)) == collect_multiset(
        [("a", 2), ("a", 4)]
    )


@pytest.mark.parametrize(
    "limit", [10_000, 500, 0], ids=["fits", "texts too long", "rows too many"]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, no_broadcasts, limit):
    df = spark.range(90).selectExpr("id", "nullif(id % 3, 2) AS key")
    lookup_df = spark.createDataFrame(
        [(0, "x" * 900), (None, "none")], "key long, text string"
    )
    with temporary_settings(spark, {MAX_BROADCAST_BYTES_SETTING: str(limit)}):
        joined_df = join_lookup(df, lookup_df, "key", "id", "left")
    assert ("Broadcast" in physical_plan(joined_df)) == (limit == 10_000)
    assert collect_multiset(joined_df, "key", "text") == {
        (0, "x" * 900): 30,
        (1, None): 30,
        (None, "none"): 30,
    }
