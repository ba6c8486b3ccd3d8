import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_multiset, collect_tuples
from tests.support.shops import utc_timestamp
from tillbook import Dataset
from tillbook.operators.constraints import ConstraintViolation
from tillbook.operators.deletion import delete_rows
from tillbook.operators.mutation import (
    insert_rows,
    update_from,
    update_where,
    with_defaults,
)
from tillbook.schema import CATEGORIES, PRODUCTS, SALES_ORDERS, STOCK_MOVEMENTS
from tillbook.session import temporary_settings
from tillbook.sources.literal import create_literal_df

NOW = utc_timestamp("2025-03-01")
NEW_PRODUCTS_SCHEMA = "sku string, name string, category_id long, price int, cost int"


@pytest.fixture
def shop(spark, example_dir) -> Dataset:
    return Dataset.open(spark, example_dir)


def test_update_evaluates_assignments_against_original_values(spark):
    df = create_literal_df(spark, [(1, 2), (3, 4), (None, 5)], "a int, b int")
    swapped = update_where(df, F.col("a") < 2, a=F.col("b"), b=F.col("a"))
    assert collect_tuples(swapped) == [(2, 1), (3, 4), (None, 5)]


def test_update_overflow_raises_even_with_ansi_mode_disabled(spark):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        df = create_literal_df(spark, [(1,)], "stock int")
        with pytest.raises(Exception, match="OVERFLOW"):
            update_where(df, F.lit(True), stock=F.col("stock") + 2**40).collect()


def test_update_from_applies_nulls_and_preserves_unmatched_rows(spark):
    target = create_literal_df(spark, [(1, "a"), (2, "b")], "id int, value string")
    source = create_literal_df(spark, [(1, None)], "id int, new_value string")
    updated = update_from(target, source, "id", value=F.col("new_value"))
    assert collect_multiset(updated) == collect_multiset([(1, None), (2, "b")])


def test_defaults_fill_omitted_columns_only(spark):
    result = with_defaults(
        create_literal_df(spark, [(None,)], "status string"), SALES_ORDERS, NOW
    )
    assert collect_tuples(result, "customer_id", "status", "total", "ordered_at") == [
        (None, None, 0, NOW)
    ]


def test_insert_assigns_defaults_and_sequential_ids(spark, shop, output_dir):
    draft = shop.draft(output_dir)
    new_products = create_literal_df(
        spark, [("Y", "y", 1, 2, 1), ("X", "x", 1, 2, 1)], NEW_PRODUCTS_SCHEMA
    )
    inserted = insert_rows(draft, PRODUCTS, new_products, ["sku"], NOW)
    assert collect_multiset(
        inserted, "id", "sku", "stock", "active", "created_at"
    ) == collect_multiset([(5, "X", 0, True, NOW), (6, "Y", 0, True, NOW)])
    assert draft["products"].count() == 6


def test_one_invalid_row_rejects_entire_insert(spark, shop, output_dir):
    draft = shop.draft(output_dir)
    new_products = create_literal_df(
        spark, [("X", "x", 1, 2, 1), ("sku 1", "y", 99, -2, 1)], NEW_PRODUCTS_SCHEMA
    )
    with pytest.raises(
        ConstraintViolation, match="range:price.*reference:category_id.*unique:sku"
    ):
        insert_rows(draft, PRODUCTS, new_products, ["sku"], NOW)
    assert draft["products"].count() == 4


def test_ledger_insert_updates_stock_and_rejects_negative_running_balance(
    spark, shop, output_dir
):
    draft = shop.draft(output_dir)
    movements = create_literal_df(
        spark,
        [(1, "out", 6), (1, "in", 9)],
        "product_id long, kind string, quantity int",
    )
    with pytest.raises(ConstraintViolation, match="range:stock"):
        insert_rows(draft, STOCK_MOVEMENTS, movements, ["quantity"], NOW)
    insert_rows(draft, STOCK_MOVEMENTS, movements, ["kind"], NOW)
    assert draft["stock_movements"].count() == 5
    assert sorted(collect_tuples(draft["products"], "id", "stock")) == [
        (1, 8),
        (2, 7),
        (3, 0),
        (4, 9),
    ]


def test_delete_referenced_product_is_restricted(shop):
    with pytest.raises(ConstraintViolation, match="restrict:order_lines"):
        delete_rows(shop, PRODUCTS, F.col("id").isin(1, 4))


def test_delete_unsold_product_cascades_to_reviews(shop):
    tables = delete_rows(shop, PRODUCTS, F.col("id") == 4).tables
    assert collect_multiset(tables["products"], "id") == collect_multiset(
        [(1,), (2,), (3,)]
    )
    assert collect_tuples(tables["reviews"], "id") == [(1,)]


def test_delete_order_cascades_and_sets_movement_order_id_to_null(shop):
    tables = delete_rows(shop, SALES_ORDERS, F.col("id") == 1).tables
    assert tables["order_lines"].count() == 4 and tables["payments"].isEmpty()
    expected_movements = shop["stock_movements"].withColumn("order_id", F.lit(None))
    assert collect_multiset(tables["stock_movements"]) == collect_multiset(
        expected_movements
    )


def test_delete_category_sets_child_parent_id_to_null(shop):
    categories = delete_rows(shop, CATEGORIES, F.col("id") == 1).tables["categories"]
    assert collect_multiset(categories, "id", "parent_id") == collect_multiset(
        [(2, None), (3, 2), (4, None)]
    )
