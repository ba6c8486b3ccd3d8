"""Test order statuses and stock balances held in Spark's state store."""

from functools import reduce
from pathlib import Path
from random import Random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import collect_multiset, collect_tuples
from tests.support.shops import append_file, make_records, make_example_shop, write_shop
from tests.test_streaming import reference_decisions
from tillbook import Dataset
from tillbook.plans.feeds import apply_shop_feeds
from tillbook.plans.orders import merge_order_updates
from tillbook.streaming import balances, orders, stock
from tillbook.streaming.keyed import BATCH_OUTCOMES_TABLE, read_current_values
from tillbook.streaming.runner import TriggerConfig

UPDATE = "seq order_id status"
MOVEMENT = "seq product_id kind quantity"
PACK_SIZED_CHANGES = [
    [-2],
    [-2, -2, 3],
    [-6, -12, 13],
    [-2, -3, -3, 5],
    [-600, -300, 7],
]


def compute_digest(changes: list[int]) -> pd.DataFrame:
    columns = {"key": 1, "seq": range(len(changes)), "value": changes}
    return balances.digest(
        pd.DataFrame(columns | {"certain": 0, "pack": 1, "mergeable": True})
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([-7, -3, -2, -1, -1, 0, 1, 4]), min_size=1, max_size=60)
)
def test_digest_matches_row_by_row_result_for_every_opening_balance(changes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(balances, "SHORT_ROWS", 2)
        digest = list(compute_digest(changes).itertuples())
    for opening_balance in range(sum(map(abs, changes)) + 2):
        assert reduce(balances.leap, digest, opening_balance) == reduce(
            balances.balance_after, changes, opening_balance
        )


@pytest.mark.parametrize(
    "choices", [[-1, -2, -4, 9], [-1, -2, -4, 7], [-1, -2, -4, 3], [-1, -3]]
)
def test_hot_key_digest_stays_small_with_or_without_stockouts(choices):
    assert len(compute_digest(Random(1).choices(choices, k=100_000))) <= 300


@pytest.mark.parametrize(
    ("choices", "most"),
    [*((choices, 300) for choices in PACK_SIZED_CHANGES), ([-5, -7, 9], 1_025)],
)
def test_digest_stays_small_without_single_unit_sales(choices, most):
    """Remainders converge more slowly when quantities are large and coprime."""
    changes = Random(1).choices(choices, k=100_000)
    digest = list(compute_digest(changes).itertuples())
    assert len(digest) <= most
    for opening_balance in (0, 1, 11, 1_001, 54_321, 10**9):
        closing_balance = reduce(balances.balance_after, changes, opening_balance)
        assert reduce(balances.leap, digest, opening_balance) == closing_balance


@pytest.mark.parametrize("followed", [0, 4, 256])
@pytest.mark.parametrize(
    "choices", [*PACK_SIZED_CHANGES[:-1], [-5, -7, 9], [-2, -3], [-2] * 9 + [-3, 0, 1]]
)
def test_pack_sized_digest_matches_row_by_row_result(monkeypatch, choices, followed):
    monkeypatch.setattr(balances, "SHORT_ROWS", 2)
    monkeypatch.setattr(balances, "FOLLOWED_BALANCES", followed)
    for length in range(1, 50):
        changes = Random(length).choices(choices, k=length)
        digest = list(compute_digest(changes).itertuples())
        for opening_balance in range(sum(map(abs, changes)) + 2):
            closing_balance = reduce(balances.balance_after, changes, opening_balance)
            assert reduce(balances.leap, digest, opening_balance) == closing_balance


def test_merged_digest_raises_on_negative_opening_balance():
    with pytest.raises(ValueError, match="negative stock"):
        reduce(balances.leap, compute_digest([5, -5] * 99).itertuples(), -1)


@pytest.mark.parametrize("units", [1, 4])
def test_hot_keys_match_reference_across_chunks_and_restart(
    spark, tmp_path, output_dir, units
):
    rng = Random(3)
    opening_balances = {1: 300, 2: -200, 2**62 + 1: 9}
    choices = [("out", units), ("out", 2), ("out", 6), ("in", 5)]
    rows = [
        (3 * n, rng.choice([1, *opening_balances]), *rng.choice(choices))
        for n in range(6_000)
    ]
    folder = write_shop(
        tmp_path / "shop", products=make_records("id stock", *opening_balances.items())
    )
    for batch in (rows[:100], rows[50:]):
        append_file(folder, "movement_feed", make_records(MOVEMENT, *reversed(batch)))
        decisions_df = stock.stream_stock_levels(
            spark, folder, output_dir, TriggerConfig(chunk_bits=12)
        )

    expected = reference_decisions(folder)
    assert collect_multiset(decisions_df) == collect_multiset(expected)
    closing_balances = {product_id: balance for _, product_id, _, balance in expected}
    assert (
        dict(collect_tuples(read_current_values(Dataset.open(spark, output_dir))))
        == closing_balances
    )


def test_orders_are_read_once_and_new_orders_are_added_to_state(
    spark, tmp_path, output_dir
):
    initial_updates = make_records(UPDATE, (1, 2, "paid"), (2, 7, "paid"))
    folder = write_shop(
        tmp_path / "shop", **make_example_shop(), order_updates=initial_updates
    )
    orders.stream_status_audit(spark, folder, output_dir)

    # Corrupt the file so that any rescan of the stored orders fails.
    Path(folder, "sales_orders.parquet", "part-0000.parquet").write_bytes(
        b"no longer Parquet"
    )
    append_file(folder, "sales_orders", make_records("id status", (7, "pending")))
    new_updates = make_records(
        UPDATE, (3, 2, "shipped"), (4, 4, "shipped"), (5, 7, "paid"), (6, 7, None)
    )
    append_file(folder, "order_updates", initial_updates + new_updates)
    audit_df = orders.stream_status_audit(spark, folder, output_dir)
    assert sorted(collect_tuples(audit_df, "seq", "old_status")) == [
        (1, "pending"),
        (3, "paid"),
        (4, "paid"),
        (5, "pending"),
    ]


def test_stream_preserves_outcomes_of_earlier_batch_job(spark, tmp_path):
    feeds = {
        "order_updates": make_records(UPDATE, (1, 2, "paid"), (2, 2, "shipped")),
        "movement_feed": make_records(MOVEMENT, (1, 1, "out", 8), (2, 1, "in", 10)),
    }
    folder = write_shop(tmp_path / "shop", **make_example_shop(), **feeds)
    apply_shop_feeds(spark, folder, folder)
    decisions_df = stock.stream_stock_levels(spark, folder)
    assert collect_multiset(decisions_df) == collect_multiset(
        [(1, 1, False, 15), (2, 1, True, 15)]
    )

    output_dir = str(tmp_path / "log")
    assert orders.stream_status_audit(spark, folder, output_dir).isEmpty()
    append_file(folder, "order_updates", make_records(UPDATE, (3, 2, "delivered")))
    merge_order_updates(spark, folder, folder)
    audit_df = orders.stream_status_audit(spark, folder, output_dir)
    assert collect_tuples(audit_df, "seq", "old_status") == [(3, "shipped")]
    assert BATCH_OUTCOMES_TABLE not in Dataset.open(spark, output_dir)
