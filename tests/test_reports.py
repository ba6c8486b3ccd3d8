from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.support.compare import (
    assert_matches_sql,
    collect_multiset,
    physical_plan,
    sql_tuples,
    collect_tuples,
)
from tests.support.shops import read_stored_records, make_records, write_shop
from tillbook.reports import (
    catalog,
    customers,
    inventory,
    lookups,
    orders,
    products,
    reachability,
    revenue,
)
from tillbook.sources.dataset import read_table
from tillbook.sql import load_query

ORDERED_REPORTS = {
    "category_tree": catalog.run_category_tree,
    "product_ranking": products.run_product_ranking,
    "monthly_revenue": revenue.run_monthly_revenue,
    "customers_above_country_avg": customers.run_customers_above_country_avg,
}
LOOKUPS = {
    "orders_for_customer": lookups.orders_for_customer,
    "lines_for_product": lookups.lines_for_product,
    "lines_for_order": lookups.lines_for_order,
    "products_in_category": lookups.products_in_category,
}
REPORTS = {
    **ORDERED_REPORTS,
    **LOOKUPS,
    "category_ancestors": catalog.run_category_ancestors,
    "category_revenue_rollup": catalog.run_category_revenue_rollup,
    "top_products_per_root_month": products.run_top_products_per_root_month,
    "product_margins": products.run_product_margins,
    "product_rating_summary": products.run_product_rating_summary,
    "products_bought_together": products.run_products_bought_together,
    "product_price_history": products.run_product_price_history,
    "monthly_revenue_by_country": revenue.run_monthly_revenue_by_country,
    "customer_cohorts": customers.run_customer_cohorts,
    "first_purchases": customers.run_first_purchases,
    "stock_ledger_balance": inventory.run_stock_ledger_balance,
    "month_end_stock": inventory.run_month_end_stock,
    "order_status_intervals": orders.run_order_status_intervals,
    "daily_order_backlog": orders.run_daily_order_backlog,
    "order_payment_balance": orders.run_order_payment_balance,
    "status_transition_times": orders.run_status_transition_times,
    "product_abc_classes": products.run_product_abc_classes,
    "linked_products": reachability.run_linked_products,
    "status_loops": reachability.run_status_loops,
    "stock_ageing": inventory.run_stock_ageing,
    "reorder_suggestions": inventory.run_reorder_suggestions,
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_without_python_udfs_or_cross_joins(spark, any_dir, name):
    report = REPORTS[name](spark, any_dir)
    assert_matches_sql(
        report, any_dir, load_query("reports", name), ordered=name in ORDERED_REPORTS
    )
    plan = physical_plan(report)
    assert not [
        node for node in ("Python", "Pandas", "Cartesian", "NestedLoop") if node in plan
    ]


@pytest.mark.parametrize("name", LOOKUPS)
def test_lookup_uses_predicate_pushdown(spark, small_dir, name):
    pushed_filters = physical_plan(LOOKUPS[name](spark, small_dir)).partition(
        "PushedFilters"
    )[2]
    assert "EqualTo(" in pushed_filters


def test_category_tree_returns_paths_and_levels(spark, example_dir):
    assert collect_tuples(
        catalog.run_category_tree(spark, example_dir), "path", "level"
    ) == [
        ("Home", 1),
        ("Tech", 1),
        ("Tech > Phones", 2),
        ("Tech > Phones > Cases", 3),
    ]


def test_category_tree_supports_locale_collation(spark, tmp_path):
    records = make_records("id name", (1, "Zumo"), (2, "Ñame"), (3, "ajo"))
    shop_dir = write_shop(tmp_path, categories=records)
    categories = read_table(spark, shop_dir, "categories")
    assert collect_tuples(catalog.category_tree(categories), "id") == [(1,), (3,), (2,)]
    assert collect_tuples(catalog.category_tree(categories, "es"), "id") == [
        (3,),
        (2,),
        (1,),
    ]


def test_ranking_gives_ties_same_rank_and_includes_cancelled_orders(spark, example_dir):
    ranking = products.run_product_ranking(spark, example_dir)
    assert collect_tuples(
        ranking, "product", "units_sold", "revenue", "category_rank"
    ) == [
        ("A", 4, 40, 1),
        ("B", 2, 40, 1),
        ("C", 4, 15, 3),
    ]


def test_revenue_skips_empty_months_and_does_not_divide_by_zero(spark, example_dir):
    assert collect_tuples(revenue.run_monthly_revenue(spark, example_dir)) == [
        (date(2024, 1, 1), 40, 40, None),
        (date(2024, 2, 1), 20, 60, -50),
        (date(2024, 4, 1), 0, 60, -100),
        (date(2024, 5, 1), 15, 75, None),
    ]


def test_country_avg_excludes_customers_without_orders_and_groups_null_country(
    spark, example_dir
):
    above_avg = customers.run_customers_above_country_avg(spark, example_dir).drop(
        "name"
    )
    assert collect_tuples(above_avg) == [(1, "CO", 40, 30), (5, None, 15, 7.5)]


def test_approx_buyer_counts_are_within_tolerance(spark, any_dir):
    exact_counts = sql_tuples(
        any_dir,
        f"""
        SELECT ancestor_id, count(*), count(DISTINCT customer_id)
        FROM ({load_query("reports", "category_ancestors")})
        JOIN products p USING (category_id)
        JOIN order_lines ON product_id = p.id
        JOIN sales_orders o ON o.id = order_id
        GROUP BY ALL
        """,
    )
    estimates = collect_tuples(catalog.run_approx_category_buyers(spark, any_dir))
    row_pairs = zip(sorted(estimates), sorted(exact_counts), strict=True)
    for (*key, estimate), (*exact_key, buyer_count) in row_pairs:
        assert key == exact_key
        assert estimate >= 1 and estimate == pytest.approx(buyer_count, rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    totals = {}
    for order in sorted(
        read_stored_records(any_dir, "sales_orders"), key=lambda order: order["total"]
    ):
        totals.setdefault(order["status"], []).append(order["total"])
    estimates = sorted(
        collect_tuples(orders.run_approx_order_total_quantiles(spark, any_dir))
    )

    assert [row[:2] for row in estimates] == [
        (s, p) for s in sorted(totals) for p in range(1, 100)
    ]
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for status, percentile, count, estimate in estimates:
        assert count == len(totals[status]) and estimate in totals[status]
        assert (
            bisect_left(totals[status], estimate)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(totals[status], estimate)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_stock_ageing_uses_fifo(spark, tmp_path):
    ledger = make_records(
        "id kind quantity moved_at",
        (1, "in", 10, "2024-01-01"),
        (2, "in", 10, "2024-01-11"),
        (3, "in", 10, "2024-01-21"),
        (4, "out", 14, "2024-01-31"),
    )
    shop_dir = write_shop(
        tmp_path, products=make_records("id cost", (1, 2)), stock_movements=ledger
    )
    remaining_stock = inventory.run_stock_ageing(spark, shop_dir).drop(
        "product_id", "moved_at"
    )
    assert collect_multiset(remaining_stock) == collect_multiset(
        [(2, 20, 6, 12), (3, 10, 10, 20)]
    )
