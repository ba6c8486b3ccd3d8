"""Test reports, audits and recipes against hand-computed results.

The synthetic dataset has ties, nulls, months with no activity, zero divisors and dangling foreign
keys. In the expected rows, ``-`` is null and ``_`` is a space. Dates are in 2024 (UTC), with the
hour omitted when it is 0.
"""

import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.support.compare import collect_tuples
from tests.support.shops import make_records, write_shop
from tillbook.quality import audits, integrity, statistics
from tillbook.recipes import (
    changing,
    composing,
    expressions,
    filtering,
    grouping,
    joining,
    ordering,
)
from tillbook.reports import catalog, customers, inventory, orders, products, revenue

EXAMPLE_SHOP = {
    "categories": make_records(
        "id name parent_id",
        (1, "Tech", None),
        (2, "Phones", 1),
        (3, "Cases", 2),
        (4, "Home", None),
        (5, "Lost", 99),
    ),
    "products": make_records(
        "id name category_id price cost stock active",
        (1, "A", 2, "10.10", 4, 5, True),
        (2, "B", 2, 20, 8, 0, True),
        (3, "C", 3, 5, 0, 12, True),
        (4, "D", 5, 8, 9, 9, False),
    ),
    "customers": make_records(
        "id name country registered_at",
        (1, "Ana", "CO", "2024-01-05"),
        (2, "Ben", "CO", "2024-01-31 23:00"),
        (3, "Cy", None, "2024-03-01"),
        (4, "Di", "MX", "2024-01-05"),
    ),
    "sales_orders": make_records(
        "id customer_id status total ordered_at",
        (1, 1, "delivered", 40, "2024-01-10"),
        (2, 1, "paid", 0, "2024-01-10"),
        (3, 3, "pending", "20.50", "2024-02-01"),
        (4, 2, "cancelled", "20.50", "2024-03-01"),
        (5, 2, "paid", 0, "2024-04-15"),
        (7, 3, "pending", 0, "2024-04-20"),
    ),
    "order_lines": make_records(
        "id order_id product_id quantity unit_price",
        (1, 1, 1, 3, 10),
        (2, 1, 1, 1, 10),
        (3, 2, 1, 1, 0),
        (4, 3, 3, 2, 0),
        (5, 4, 2, 1, 20),
        (6, 5, 1, 1, 10),
        (7, 7, 2, 1, 20),
        (8, 99, 4, 1, 8),
    ),
    "payments": make_records(
        "id order_id amount method status paid_at",
        (1, 1, 40, "cash", "failed", "2024-01-09"),
        (2, 1, 40, "credit_card", "succeeded", "2024-01-10"),
        (3, 1, 40, "debit_card", "succeeded", "2024-01-10"),
        (4, 4, "20.50", "cash", "refunded", "2024-03-02"),
        (5, 99, 1, "barter", "pending", "2024-03-02"),
    ),
    "stock_movements": make_records(
        "id product_id kind quantity reason order_id moved_at",
        (1, 1, "in", 10, "delivery", None, "2024-01-02"),
        (2, 1, "out", 4, "sale", 1, "2024-01-10"),
        (3, 2, "out", 1, None, 4, "2024-03-01"),
        (4, 2, "out", 2, None, None, "2024-03-31"),
        (5, 3, "out", 2, None, 3, "2024-02-01"),
    ),
    "reviews": make_records(
        "id product_id customer_id rating comment reviewed_at",
        (1, 1, 1, 5, "", "2024-01-10"),
        (2, 1, 1, 4, None, "2024-01-09"),
        (3, 1, 2, 4, "fine", "2024-05-01"),
        (4, 2, 4, 1, None, "2024-01-01"),
    ),
    "order_audit": make_records(
        "id order_id old_status new_status changed_at",
        (1, 1, "pending", "paid", "2024-01-10"),
        (2, 1, "paid", "shipped", "2024-01-10"),
        (3, 1, "pending", "delivered", "2024-01-12 06:00"),
        (4, 2, None, "pending", "2024-01-10 12:00"),
    ),
}

EXPECTED_ROWS = {
    catalog.run_category_revenue_rollup: "1 1 0 90 10 3; 2 2 90 90 10 3; 3 3 0 0 2 1; 4 1 0 0 0 0",
    products.run_product_margins: "1 2 50 24 26 52 54.29; 2 2 20 8 12 60 54.29; 3 3 0 0 0 - -",
    products.run_product_rating_summary: "1 3 2 0 0 0 2 1 4.33 3.5; 2 1 0 1 0 0 0 0 1 3.5",
    products.run_product_price_history: """
        1 1 10 01-10 01-10 2 4; 1 2 0 01-10 01-10 1 1; 1 3 10 04-15 04-15 1 1
        2 1 20 03-01 04-20 2 2; 3 1 0 02-01 02-01 1 2""",
    products.run_product_abc_classes: "1 50 51.02 A; 2 40 91.84 A; 4 8 100 B",
    revenue.run_monthly_revenue_by_country: """
        CO 01-01 40 40 - 100; CO 04-01 10 50 -75 33.33; - 02-01 0 0 - -; - 04-01 20 20 - 66.67""",
    customers.run_customer_cohorts: """
        01-01 0 3 1 2 40 33.33; 01-01 3 3 1 1 0 33.33
        03-01 -1 1 1 1 20.5 100; 03-01 1 1 1 1 0 100""",
    customers.run_first_purchases: """
        1 1 1 1 01-10 3 10 3; 1 2 6 5 04-15 1 10 1; 2 2 5 4 03-01 1 20 1
        2 3 7 7 04-20 1 20 1; 3 3 4 3 02-01 2 0 1""",
    inventory.run_month_end_stock: """
        1 01-01 10 4 6 24; 1 02-01 0 0 6 24; 1 03-01 0 0 6 24
        2 03-01 0 3 -3 -24; 3 02-01 0 2 -2 0; 3 03-01 0 0 -2 0""",
    inventory.run_reorder_suggestions: "2 sku_2 0 3 0 1",
    orders.run_order_status_intervals: """
        1 0 pending 01-10 01-10 0; 1 1 paid 01-10 01-10 0
        1 2 shipped 01-10 01-12T06 194400000000; 1 3 delivered 01-12T06 - -
        2 0 - 01-10 01-10T12 43200000000; 2 1 pending 01-10T12 - -
        3 0 pending 02-01 - -; 4 0 cancelled 03-01 - -
        5 0 paid 04-15 - -; 7 0 pending 04-20 - -""",
    orders.run_daily_order_backlog: """
        01-10 shipped 1; 01-10 pending 1; 01-11 shipped 1; 01-11 pending 1
        01-12 delivered 1; 01-12 pending 1""",
    orders.run_order_payment_balance: """
        1 3 1 80 0 -40 debit_card False; 2 0 0 0 0 0 - True; 3 0 0 0 0 20.5 - False
        4 1 0 0 20.5 20.5 cash False; 5 0 0 0 0 0 - True; 7 0 0 0 0 0 - False""",
    orders.run_status_transition_times: """
        pending paid 1 0 0; paid shipped 1 0 0; pending delivered 1 54 54; - pending 1 12 12""",
    audits.run_premature_events: """
        payment_before_order 1 01-09 01-10; review_before_purchase 2 01-09 01-10
        order_before_registration 3 02-01 03-01""",
    audits.run_audit_chain_breaks: "3 gap 1 shipped pending; 4 stale 2 paid pending",
    audits.run_misbooked_sales: "1 1 2 1 4 4; 2 1 1 0 1 0; 5 1 1 0 1 0; 7 2 1 0 1 0; 99 4 1 0 1 0",
    audits.run_status_matrix: """
        delivered succeeded 2 1; delivered failed 1 2; cancelled refunded 1 3""",
    statistics.run_top_keys: """
        customers_by_orders 1 1 2; customers_by_orders 2 2 2; customers_by_orders 3 3 2
        products_by_lines 1 1 4; products_by_lines 2 2 2
        products_by_lines 3 3 1; products_by_lines 4 4 1; categories_by_products 1 2 2
        categories_by_products 2 3 1; categories_by_products 3 5 1""",
    integrity.run_integrity_tests: """
        customers 4 False; products 4 False; sales_orders 6 False; categories 5 False; roots 2 False
        categories_used 3 False; largest_category 2 True; buyers 3 False; dangling_parents 1 False
        cost_not_below_price 1 False; total_mismatches 4 False; unsuccessful_payments 1 False
        duplicate_reviews 1 False; unverified_reviews 1 False; movement_surplus -4 False""",
    changing.customers_safe_from_deletion: "1 2; 2 2; 3 2",
    changing.free_order_deletion_reach: """
        sales_orders deleted 3; order_lines deleted 3; order_audit deleted 1""",
    composing.buyers_by_order_count: "2 2 60.5; 1 1 0",
    composing.products_per_level: "2 2; 3 1",
    composing.vacant_order_ids: "6",
    expressions.customer_labels: "1 #1_Ana,_CO; 2 #2_Ben,_CO; 3 -; 4 #4_Di,_MX",
    expressions.stock_valuation: "1 20 30.5; 2 0 0; 3 0 60; 4 81 -9",
    expressions.sale_prices: "1 10.1 8.59; 2 20 17; 3 5 4.25; 4 8 6.8",
    expressions.price_bands: "0 2; 10 1; 20 1",
    expressions.availability: "1 low; 2 sold_out; 3 in_stock; 4 retired",
    expressions.markups: "1 152.5; 2 150; 3 -; 4 -11.11",
    expressions.sign_ups_per_month: "01-01 3; 03-01 1",
    expressions.ratings_in_words: "1 5 great; 2 4 good; 3 4 good; 4 1 bad",
    grouping.movements_per_kind: "in 1; out 4",
    grouping.sales_per_product: "1 6 50; 2 2 40; 3 2 0; 4 1 8",
    grouping.net_per_product: "1 6; 2 -3; 3 -2",
    grouping.overall_rating: "3.5",
    grouping.longest_order: "2",
    grouping.buyers_per_month: "01-01 1; 02-01 1; 03-01 1; 04-01 2",
    grouping.prices_charged: "1 10; 1 0; 2 20; 3 0; 4 8",
    grouping.orders_charged_repeatedly: "1 2 80",
    joining.payments_with_orders: "1 1 1 40 40; 2 1 1 40 40; 3 1 1 40 40; 4 4 2 20.5 20.5",
    joining.categories_with_parents: "2 Phones 1 Tech; 3 Cases 2 Phones",
    joining.price_gaps: "1 10.1 9.9; 2 20 0; 3 5 15; 4 8 12",
    joining.payments_by_channel: "card 2; cash 2; - 1",
    ordering.buyers_with_country_mean: "1 CO 40 30.25; 2 CO 20.5 30.25; 3 - 20.5 20.5",
}

# Queries that mostly pass rows through are checked on a subset of columns: (columns, rows).
EXPECTED_COLUMNS_AND_ROWS = {
    changing.empty_orders_cancelled: (
        "id status",
        "1 delivered; 2 paid; 3 pending; 4 cancelled; 5 paid; 7 cancelled",
    ),
    changing.statuses_from_log: (
        "id status",
        "1 delivered; 2 pending; 3 pending; 4 cancelled; 5 paid; 7 pending",
    ),
    changing.tree_without_empty_roots: ("id parent_id", "2 -; 3 2; 5 99"),
    composing.pick_list: (
        "line_id unit_no",
        "1 1; 1 2; 1 3; 2 1; 3 1; 4 1; 4 2; 5 1; 6 1; 7 1; 8 1",
    ),
    expressions.orders_for_bookkeeping: (
        "total_text whole_total",
        "40.00 40; 20.50 21; 20.50 21; 0.00 0; 0.00 0; 0.00 0",
    ),
    filtering.small_billable_orders: ("id", "1; 3"),
    filtering.settled_orders: ("id", "1; 2; 5"),
    filtering.mixed_reviews: ("id", "2; 3"),
    filtering.explained_adjustments: ("id", "1"),
    filtering.real_transitions: ("id", "1; 2; 3; 4"),
    ordering.orders_ranked_in_status: ("id total_rank", "1 1; 2 1; 5 1; 3 1; 7 2; 4 1"),
    ordering.customers_by_seniority: ("id customer_no", "1 1; 4 2; 2 3; 3 4"),
    ordering.spend_to_date: (
        "id spend_to_date",
        "1 40; 2 40; 3 20.5; 4 20.5; 5 20.5; 7 20.5",
    ),
    ordering.time_between_orders: (
        "id since_last_us",
        "1 -; 2 0; 3 -; 4 -; 5 3888000000000; 7 6825600000000",
    ),
}

EXPECTED_ORDERED_COLUMNS_AND_ROWS = {
    ordering.customer_directory: ("id", "2; 1; 4; 3"),
    ordering.payment_mix: (
        "method status",
        "credit_card succeeded; debit_card succeeded; cash failed; cash refunded; barter pending",
    ),
    ordering.worst_totals: ("order_id difference", "3 20.5; 7 -20; 5 -10; 4 0.5"),
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("by_hand"), **EXAMPLE_SHOP)


def written(value: object) -> str:
    if isinstance(value, datetime):
        return f"{value.astimezone(UTC):%Y-%m-%dT%H}".removeprefix(
            "2024-"
        ).removesuffix("T00")
    if isinstance(value, date):
        return str(value).removeprefix("2024-")
    if isinstance(value, Decimal):
        return f"{value.normalize():f}"
    return "-" if value is None else str(value).replace(" ", "_")


def format_rows(df, columns: str = "") -> list[str]:
    return [" ".join(map(written, row)) for row in collect_tuples(df, *columns.split())]


def parse_expected_rows(text: str) -> list[str]:
    return re.split(r"\s*[;\n]\s*", text.strip())


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_all_columns(spark, shop_dir, query):
    assert sorted(format_rows(query(spark, shop_dir))) == sorted(
        parse_expected_rows(EXPECTED_ROWS[query])
    )


@pytest.mark.parametrize("query", EXPECTED_COLUMNS_AND_ROWS)
def test_computed_columns(spark, shop_dir, query):
    columns, expected = EXPECTED_COLUMNS_AND_ROWS[query]
    assert sorted(format_rows(query(spark, shop_dir), columns)) == sorted(
        parse_expected_rows(expected)
    )


@pytest.mark.parametrize("query", EXPECTED_ORDERED_COLUMNS_AND_ROWS)
def test_row_order(spark, shop_dir, query):
    columns, expected = EXPECTED_ORDERED_COLUMNS_AND_ROWS[query]
    assert format_rows(query(spark, shop_dir), columns) == parse_expected_rows(expected)
