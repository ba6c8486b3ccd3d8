from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import collect_multiset, physical_plan, collect_tuples
from tillbook.operators.balances import (
    MAX_UNSPLIT_ROWS,
    compute_bounded_balances,
    split_into_segments,
)
from tillbook.operators.ordered import (
    BLOCK,
    Lead,
    Lag,
    Rank,
    RowNumber,
    RunningSum,
    number_rows,
    ordered_groups,
)
from tillbook.session import temporary_settings
from tillbook.sources.scratch import materialize

ROW_COUNT = 6_000
CHANGES_SCHEMA = "account long, seq long, change long, opening long"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third share a hot key, a third have a null key, and half share a timestamp."""
    return materialize(
        spark.range(ROW_COUNT).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('k', id % 200) END AS key",
            "timestamp_micros(if(id % 2 = 0, 500, pmod(hash(id), 1000))) AS time",
            "pmod(hash(id, 1), 21) - 10 AS amount",
            "nullif(pmod(hash(id, 2), 3), 0) AS label",
        )
    )


@pytest.mark.parametrize("key", ["key", None])
def test_split_windows_match_native_windows(skewed, tiny_blocks, key):
    groups = ordered_groups(skewed, key, ["time", "id"])
    actual = groups.add(
        number=RowNumber(),
        total=RunningSum("amount"),
        before=Lag("label"),
        after=Lead("label"),
    ).add(total_of_totals=RunningSum("total"))

    window = Window.partitionBy(key or F.lit(0)).orderBy("time", "id")
    expected = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("amount").over(window).alias("total"),
        F.lag("label").over(window),
        F.lead("label").over(window),
    ).select("*", F.sum("total").over(window))
    assert groups.hot is not None
    assert collect_multiset(actual.rows) == collect_multiset(expected)


def test_split_rank_matches_native_rank_with_many_ties(skewed, tiny_blocks):
    actual = ordered_groups(skewed, "key", ["time"]).add(rank=Rank("id")).rows
    expected = skewed.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy("time"))
    )
    assert collect_multiset(actual) == collect_multiset(expected)


def test_hot_keys_split_into_small_blocks_despite_tied_timestamps(skewed, tiny_blocks):
    block_sizes = (
        ordered_groups(skewed, "key", ["time", "id"])
        .blocked.groupBy("key", BLOCK)
        .count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < ROW_COUNT / 12
    assert (
        block_sizes.where("key LIKE 'k%'")
        .groupBy("key")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_chained_window_functions_shuffle_input_once(skewed, tiny_blocks):
    groups = ordered_groups(skewed, "key", ["time", "id"])
    plan = physical_plan(
        groups.add(before=Lag("amount")).add(total=RunningSum("amount")).rows
    )
    main_branch_plan = plan[: plan.index("FileScan")]
    assert main_branch_plan.count("Exchange") == 1


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark, tiny_blocks):
    df = spark.range(0, 3_000, 3).repartition(5)
    numbered = number_rows(df, [-F.col("id")], "number", after=40)
    assert sorted(collect_tuples(numbered)) == [
        (3 * n, 1_040 - n) for n in range(1_000)
    ]


def reference_decisions(rows: list[tuple]) -> list[tuple]:
    decisions, balances = [], {}
    for account, seq, change, opening_balance in rows:
        balance = balances.get(account, opening_balance)
        accepted = change >= 0 or balance + change >= 0
        balances[account] = balance + change if accepted else balance
        decisions.append((account, seq, accepted, balances[account]))
    return decisions


@pytest.mark.parametrize(
    "uncut_rows", [MAX_UNSPLIT_ROWS, 0], ids=["whole", "in stretches"]
)
@pytest.mark.parametrize(
    "drift", [-3, 0, 3], ids=["short of stock", "balanced", "well stocked"]
)
def test_bounded_balances_match_sequential_reference(
    spark, tiny_blocks, drift, uncut_rows
):
    rng = Random(drift)
    opening_balances = {1: 10, 2: -25, 3: 0} | {
        account: rng.randrange(9) for account in range(4, 60)
    }
    accounts = rng.choices([1, 2, 3] * 20 + list(opening_balances), k=4_000)
    rows = [
        (account, seq, rng.randint(-9, 9) + drift, opening_balances[account])
        for seq, account in enumerate(accounts)
    ]

    changes = materialize(spark.createDataFrame(rows[::-1], CHANGES_SCHEMA))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert collect_multiset(
            compute_bounded_balances(changes, uncut_rows)
        ) == collect_multiset(reference_decisions(rows))


def test_balance_carries_over_across_multiple_blocks(spark, tiny_blocks):
    rng = Random(4)
    amounts_with_outliers = rng.choices(
        [-1, -2, -4, 2, -300, 900], [300, 200, 100, 100, 3, 1], k=12_000
    )
    rows = [
        (seq % 3, seq, change, seq % 3 * 800)
        for seq, change in enumerate(amounts_with_outliers)
    ]
    changes = materialize(spark.createDataFrame(rows, CHANGES_SCHEMA))
    assert collect_multiset(
        compute_bounded_balances(changes, uncut_rows=0)
    ) == collect_multiset(reference_decisions(rows))


@pytest.mark.parametrize(
    ("amounts", "opening"),
    [([-1, -1, -2, -3, -4, 6], 50), ([-2, -2, -2, -4, -4, 6], 51)],
    ids=["to the last unit", "in pairs"],
)
def test_frequently_depleted_account_splits_into_short_segments(
    spark, tiny_blocks, amounts, opening
):
    rng = Random(2)
    rows = [(1, seq, rng.choice(amounts), opening) for seq in range(ROW_COUNT)]
    changes = materialize(
        spark.createDataFrame(rows, CHANGES_SCHEMA).withColumn("certain", F.lit(0))
    )
    segments = split_into_segments(ordered_groups(changes, "account", ["seq"])).groupBy(
        "stretch", "opening"
    )
    assert segments.count().agg(F.max("count")).first()[0] < ROW_COUNT / 12
    assert collect_multiset(
        compute_bounded_balances(changes, uncut_rows=0)
    ) == collect_multiset(reference_decisions(rows))


def test_always_funded_or_always_overdrawn_accounts_skip_pandas_udf(spark, tiny_blocks):
    funded_rows = [(1, seq, (-1) ** seq, 1) for seq in range(200)]
    overdrawn_rows = [(2, seq, (-1) ** seq, -500) for seq in range(200, 400)]
    changes = materialize(
        spark.createDataFrame(funded_rows + overdrawn_rows, CHANGES_SCHEMA)
    )
    result = compute_bounded_balances(changes)
    assert collect_multiset(result) == collect_multiset(
        reference_decisions(funded_rows + overdrawn_rows)
    )
    assert "Pandas" not in physical_plan(result)


def test_hot_account_is_still_split_after_deposit_exceeds_ceiling(
    spark, tiny_blocks, fold_sizes
):
    rng, ceiling = Random(1), 900
    amounts = [
        2_000,
        2_000,
        *rng.choices([-3, 4, 2_000, -2_000], [40, 50, 1, 1], k=1_500),
    ]
    rows = [
        (1 + (seq % 100 == 1), seq, change, 20) for seq, change in enumerate(amounts)
    ]
    balances, expected = {1: 20, 2: 20}, []
    for account, seq, change, _ in rows:
        accepted = 0 <= balances[account] + change <= ceiling
        balances[account] += change * accepted
        expected.append((account, seq, accepted, balances[account]))

    changes = materialize(spark.createDataFrame(rows, CHANGES_SCHEMA))
    assert collect_multiset(
        compute_bounded_balances(changes, ceiling=ceiling)
    ) == collect_multiset(expected)
    assert max(fold_sizes) < len(rows) / 2
