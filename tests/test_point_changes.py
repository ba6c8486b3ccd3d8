from decimal import Decimal

import pytest

from tests.support.compare import collect_multiset, collect_tuples
from tests.support.shops import (
    utc_timestamp,
    make_records,
    make_example_shop,
    write_shop,
)
from tillbook import Dataset
from tillbook.cli import main
from tillbook.operators.ledger import MAX_STOCK
from tillbook.plans.point_changes import book_movement, update_order
from tillbook.plans.storage import prepare_partitioned_shop
from tillbook.sources.dataset import Draft

NOW = utc_timestamp("2025-03-01")


def test_point_change_rewrites_one_partition_and_logs_in_same_commit(spark, tmp_path):
    records = make_records("id", *((n,) for n in range(6_000)))
    shop_dir = write_shop(
        tmp_path, products=records, sales_orders=records, order_audit=[{"id": 8}]
    )
    before = prepare_partitioned_shop(spark, shop_dir, shop_dir)
    assert book_movement(spark, shop_dir, 4_000, "in", 3, "found", NOW) == "applied"
    assert update_order(spark, shop_dir, 17, "paid", Decimal("2.50"), NOW) == "applied"
    assert update_order(spark, shop_dir, 17, "paid", now=NOW) == "applied"

    after = Dataset.open(spark, shop_dir)
    assert after.version == before.version + 3
    for name in ("products", "sales_orders"):
        old_dirs, new_dirs = (
            set(shop.tables[name].folders) for shop in (before, after)
        )
        assert len(old_dirs) == len(new_dirs) >= 3 and len(old_dirs - new_dirs) == 1
        assert after[name].count() == 6_000
    assert collect_tuples(after["products"].filter("stock > 0"), "id", "stock") == [
        (4_000, 3)
    ]
    assert collect_tuples(
        after["sales_orders"].filter("status = 'paid'"), "id", "total"
    ) == [(17, 2.5)]
    assert collect_tuples(after["stock_movements"]) == [
        (1, 4_000, "in", 3, "found", None, NOW)
    ]
    assert collect_tuples(after["order_audit"].filter("id > 8")) == [
        (9, 17, "pending", "paid", NOW)
    ]


def test_rejected_and_interrupted_changes_leave_dataset_unchanged(
    spark, tmp_path, monkeypatch
):
    shop_dir = write_shop(tmp_path, **make_example_shop())
    movements = [
        (1, "In", 1),
        (9, "in", 1),
        (1, "out", 0),
        (1, "out", 6),
        (1, "in", MAX_STOCK),
    ]
    outcomes = [book_movement(spark, shop_dir, *movement) for movement in movements]
    assert outcomes == ["domain", "invalid", "invalid", "stock", "stock"]
    assert update_order(spark, shop_dir, 9, "lost") == "domain"
    assert (
        main(["update-order", "1", shop_dir, "--status", "paid", "--total=-1"], spark)
        == 1
    )

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Draft, "publish")
        book_movement(spark, shop_dir, 1, "out", 5)
    assert Dataset.open(spark, shop_dir).version == 1

    assert main(["move-stock", "1", "out", "5", shop_dir], spark) == 0
    shop = Dataset.open(spark, shop_dir)
    assert collect_multiset(shop["products"], "id", "stock") == collect_multiset(
        [(1, 0), (2, 7), (3, 0), (4, 9)]
    )
    assert shop["stock_movements"].count() == 4
