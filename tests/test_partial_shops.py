import pytest

from tests.support.compare import (
    assert_binomial_count,
    assert_matches_sql,
    collect_multiset,
    collect_tuples,
)
from tests.support.shops import (
    utc_timestamp,
    read_stored_records,
    make_records,
    make_example_shop,
    write_shop,
)
from tillbook import Dataset
from tillbook.operators.hierarchy import with_ancestors
from tillbook.plans.extract import extract_test_shop
from tillbook.plans.restore import restore_shop_as_of
from tillbook.plans.stock import STOCK_OVERFLOW_TABLE
from tillbook.schema import STORED_TABLES
from tillbook.sources.literal import create_literal_df
from tillbook.sql import load_query


def test_restored_shop_matches_sql(spark, any_dir, output_dir):
    restored = restore_shop_as_of(spark, any_dir, output_dir)
    assert_matches_sql(restored, any_dir, load_query("plans", "restore_shop_as_of"))


def test_restores_statuses_and_stock_as_of_cutoff(spark, tmp_path, output_dir):
    history = {
        "order_audit": make_records(
            "id order_id old_status new_status changed_at",
            (1, 1, "pending", "paid", "2024-01-11"),
            (2, 1, "paid", "shipped", "2024-01-11"),
            (3, 1, "shipped", "delivered", "2024-04-15"),
            (4, 3, "paid", "cancelled", "2024-05-01"),
            (5, 2, None, "paid", "2024-05-01"),
        ),
        "stock_movements": make_records(
            "id product_id kind quantity moved_at",
            (1, 1, "out", 4, "2024-01-10"),
            (2, 1, "in", 9, "2024-04-15"),
            (3, 2, "in", 7, "2024-06-01"),
        ),
    }
    shop_dir = write_shop(tmp_path / "shop", **make_example_shop() | history)
    restore_shop_as_of(spark, shop_dir, output_dir, utc_timestamp("2024-04-15"))
    restored = Dataset.open(spark, output_dir)
    assert dict(collect_tuples(restored["sales_orders"], "id", "status")) == {
        1: "shipped",
        2: "pending",
        3: "paid",
    }
    assert dict(collect_tuples(restored["products"], "id", "stock")) == {
        1: -4,
        2: 0,
        3: 0,
        4: 9,
    }
    assert collect_multiset(restored["order_lines"], "id") == collect_multiset(
        [(1,), (2,), (3,)]
    )
    assert collect_tuples(restored[STOCK_OVERFLOW_TABLE]) == [(1, -4)]


@pytest.mark.parametrize("job", [restore_shop_as_of, extract_test_shop])
def test_rejects_overwriting_source_shop(spark, example_dir, job):
    with pytest.raises(ValueError, match="apart from"):
        job(spark, example_dir, example_dir)


def test_extract_contains_exactly_sampled_customers_and_related_rows(
    spark, any_dir, output_dir
):
    manifest = collect_multiset(
        extract_test_shop(spark, any_dir, output_dir, share=0.2)
    )
    shop = {
        table.name: {row["id"]: row for row in read_stored_records(any_dir, table.name)}
        for table in STORED_TABLES
    }

    def find_matching_ids(name: str, key_column: str, ids: set) -> set:
        return {row_id for row_id, row in shop[name].items() if row[key_column] in ids}

    expected_ids = {
        "customers": {row_id for name, row_id in manifest if name == "customers"}
    }
    assert_binomial_count(len(expected_ids["customers"]), len(shop["customers"]), 0.2)
    for name in ("sales_orders", "reviews"):
        expected_ids[name] = find_matching_ids(
            name, "customer_id", expected_ids["customers"]
        )
    for name in ("order_lines", "payments", "order_audit", "stock_movements"):
        expected_ids[name] = find_matching_ids(
            name, "order_id", expected_ids["sales_orders"]
        )
    referencing_tables = ("order_lines", "reviews", "stock_movements")
    product_ids = {
        shop[name][row_id]["product_id"]
        for name in referencing_tables
        for row_id in expected_ids[name]
    }
    expected_ids["products"], expected_ids["categories"] = (
        find_matching_ids("products", "id", product_ids),
        set(),
    )
    movement_ids = find_matching_ids(
        "stock_movements", "product_id", expected_ids["products"]
    )
    expected_ids["stock_movements"] |= movement_ids & find_matching_ids(
        "stock_movements", "order_id", {None}
    )
    for node in (
        shop["products"][row_id]["category_id"] for row_id in expected_ids["products"]
    ):
        while node in shop["categories"] and node not in expected_ids["categories"]:
            expected_ids["categories"].add(node)
            node = shop["categories"][node]["parent_id"]

    assert manifest == collect_multiset(
        (name, row_id) for name, ids in expected_ids.items() for row_id in ids
    )
    extract = Dataset.open(spark, output_dir)
    for name, ids in expected_ids.items():
        assert collect_multiset(extract[name]) == collect_multiset(
            tuple(shop[name][row_id].values()) for row_id in ids
        )


def test_with_ancestors_handles_deep_hierarchies_and_cycles(spark):
    edges = [(n, n - 1) for n in range(1, 20)] + [
        (30, 31),
        (31, 32),
        (32, 31),
        (40, None),
    ]
    nodes = create_literal_df(spark, edges, "id long, parent_id long")
    result = with_ancestors(
        nodes, create_literal_df(spark, [(12,), (30,), (99,)], "id long")
    )
    assert sorted(collect_tuples(result, "id")) == [
        (n,) for n in [*range(1, 13), 30, 31, 32]
    ]
