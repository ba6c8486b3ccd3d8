"""Audits of business rules not covered by declared constraints. Each returns the violations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import AMOUNT, from_cents
from tillbook.functions.terms import domain_sort_keys
from tillbook.operators.groups import join_aggregate, union_all
from tillbook.operators.hierarchy import find_unreachable_nodes
from tillbook.operators.ordered import Lead, Lag, ordered_groups
from tillbook.operators.skew import repartition_parent
from tillbook.reports.inventory import compute_ledger_balances
from tillbook.reports.sales import (
    customers_with_join_key,
    orders_with_join_key,
    products_with_join_key,
    aggregate_lines_by_order,
    join_lines_to_orders,
)
from tillbook.schema import ORDER_STATUSES, PAYMENT_STATUSES, SETTLED_STATUSES
from tillbook.sources.dataset import read_table, read_tables

_PRODUCT_CUSTOMER_KEYS = ["product_id", "customer_id"]


def cut_off_categories(categories: DataFrame) -> DataFrame:
    """Return categories unreachable from any root, with the cause: a missing parent or a cycle."""
    return find_unreachable_nodes(categories).withColumnRenamed("id", "category_id")


def run_cut_off_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories that are missing from the hierarchy reports, with the cause."""
    return cut_off_categories(read_table(spark, data_dir, "categories"))


def unprofitable_products(products: DataFrame) -> DataFrame:
    """Return products whose cost is greater than or equal to their price."""
    excess = (F.col("cost") - F.col("price")).cast(AMOUNT)
    return (
        products_with_join_key(products)
        .filter(F.col("cost") >= F.col("price"))
        .select("product_id", "sku", "price", "cost", excess.alias("excess"))
    )


def run_unprofitable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products that can't be sold at a profit."""
    return unprofitable_products(read_table(spark, data_dir, "products"))


def mismatched_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose stored total differs from their line sum, ignoring empty orders."""
    return (
        repartition_parent(orders_with_join_key(orders), "order_id", lines)
        .join(aggregate_lines_by_order(lines), "order_id")
        .withColumn("line_sum", from_cents(F.col("cents")))
        .withColumn("difference", (F.col("total") - F.col("line_sum")).cast(AMOUNT))
        .filter(F.col("total") != F.col("line_sum"))
        .select("order_id", "total", "line_sum", "difference", "line_count")
    )


def run_mismatched_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored order totals that need recomputing."""
    return mismatched_totals(
        *read_tables(spark, data_dir, "sales_orders", "order_lines")
    )


def unsuccessful_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return unsuccessful payments for orders that are paid, shipped or delivered.

    ``has_success`` distinguishes a harmless failed attempt from an order that was never paid.
    """
    is_successful = F.col("status") == "succeeded"
    paid_orders = (
        payments.filter(is_successful)
        .groupBy("order_id")
        .agg(F.lit(True).alias("has_success"))
    )
    settled_orders = (
        orders_with_join_key(orders)
        .filter(F.col("status").isin(*SETTLED_STATUSES))
        .select("order_id", F.col("status").alias("order_status"))
        .join(paid_orders, "order_id", "left")
    )
    return join_aggregate(
        payments.filter(~is_successful), settled_orders, ["order_id"]
    ).select(
        F.col("id").alias("payment_id"),
        "order_id",
        "order_status",
        F.col("status").alias("payment_status"),
        F.col("has_success").isNotNull().alias("has_success"),
    )


def run_unsuccessful_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments that are inconsistent with their order's status."""
    return unsuccessful_payments(
        *read_tables(spark, data_dir, "sales_orders", "payments")
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return (product, customer) pairs with more than one review."""
    return (
        reviews.groupBy(*_PRODUCT_CUSTOMER_KEYS)
        .agg(
            F.count("*").alias("review_count"),
            F.max_by("id", F.struct("reviewed_at", "id")).alias("latest_review_id"),
            (F.min("rating") != F.max("rating")).alias("ratings_differ"),
        )
        .filter(F.col("review_count") > 1)
    )


def run_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the limit of one review per product and customer."""
    return duplicate_reviews(read_table(spark, data_dir, "reviews"))


def unverified_reviews(
    reviews: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return reviews whose author has no order for the product, of any status or date."""
    purchases = (
        join_lines_to_orders(lines, orders).select(*_PRODUCT_CUSTOMER_KEYS).distinct()
    )
    return join_aggregate(
        reviews, purchases, _PRODUCT_CUSTOMER_KEYS, "left_anti"
    ).select(
        F.col("id").alias("review_id"), *_PRODUCT_CUSTOMER_KEYS, "rating", "reviewed_at"
    )


def run_unverified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reviews with no matching purchase."""
    return unverified_reviews(
        *read_tables(spark, data_dir, "reviews", "order_lines", "sales_orders")
    )


def misbooked_sales(lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Return sales with duplicate, missing or wrong-quantity ledger rows, by order and product."""
    sale_lines = lines.select("order_id", "product_id", F.col("quantity").alias("sold"))
    sale_movements = movements.filter(
        (F.col("kind") == "out") & F.col("order_id").isNotNull()
    ).select("order_id", "product_id", F.col("quantity").alias("booked"))
    return (
        sale_lines.unionByName(sale_movements, allowMissingColumns=True)
        .groupBy("order_id", "product_id")
        .agg(
            F.count("sold").alias("line_count"),
            F.count("booked").alias("movement_count"),
            F.zeroifnull(F.sum("sold")).alias("line_units"),
            F.zeroifnull(F.sum("booked")).alias("movement_units"),
        )
        .filter("line_count <> movement_count OR line_units <> movement_units")
    )


def run_misbooked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the stock ledger and the order lines."""
    return misbooked_sales(
        *read_tables(spark, data_dir, "order_lines", "stock_movements")
    )


def status_matrix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Count payments by order status and payment status, numbered in declared status order."""
    status_window = Window.orderBy(
        *domain_sort_keys("order_status", ORDER_STATUSES),
        *domain_sort_keys("payment_status", PAYMENT_STATUSES),
    )
    return (
        payments.groupBy("order_id", F.col("status").alias("payment_status"))
        .count()
        .join(
            orders_with_join_key(orders).withColumnRenamed("status", "order_status"),
            "order_id",
        )
        .groupBy("order_status", "payment_status")
        .agg(F.sum("count").alias("payment_count"))
        .withColumn("position", F.row_number().over(status_window))
    )


def run_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts by order status and payment status to help identify invalid combinations."""
    return status_matrix(*read_tables(spark, data_dir, "sales_orders", "payments"))


def premature_events(
    payments: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return payments, reviews and orders timestamped before their prerequisite event."""
    first_purchases = (
        join_lines_to_orders(lines, orders)
        .groupBy(*_PRODUCT_CUSTOMER_KEYS)
        .agg(F.min("ordered_at").alias("ordered_at"))
    )
    payment_events = payments.join(orders_with_join_key(orders), "order_id")
    review_events = join_aggregate(reviews, first_purchases, _PRODUCT_CUSTOMER_KEYS)
    order_events = orders.join(customers_with_join_key(customers), "customer_id")
    return union_all(
        [
            _find_timestamp_violations(
                "payment_before_order", payment_events, "paid_at", "ordered_at"
            ),
            _find_timestamp_violations(
                "review_before_purchase", review_events, "reviewed_at", "ordered_at"
            ),
            _find_timestamp_violations(
                "order_before_registration", order_events, "ordered_at", "registered_at"
            ),
        ]
    )


def _find_timestamp_violations(
    rule: str, rows: DataFrame, event_time_col: str, min_time_col: str
) -> DataFrame:
    return (
        rows.filter(F.col(event_time_col) < F.col(min_time_col))
        .select(F.lit(rule), "id", event_time_col, min_time_col)
        .toDF("rule", "row_id", "happened_at", "not_before")
    )


def run_premature_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with chronologically inconsistent timestamps."""
    tables = ("payments", "sales_orders", "reviews", "order_lines", "customers")
    return premature_events(*read_tables(spark, data_dir, *tables))


def audit_chain_breaks(audit_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Return audit rows that contradict the previous row (``gap``) or the order (``stale``).

    Each order's stored status is appended to its log as the final event, so that both problems
    can be detected by comparing adjacent rows.
    """
    stored_statuses = orders.select(
        F.col("id").alias("order_id"), F.col("status").alias("stored_status")
    )
    events = audit_log.unionByName(stored_statuses, allowMissingColumns=True)
    is_stored_status = F.col("id").isNull()
    windowed = ordered_groups(
        events, "order_id", [is_stored_status, "changed_at", "id"]
    ).add(status_before=Lag("new_status"), status_after=Lead("stored_status"))
    comparisons = F.stack(
        F.lit(2),
        *(F.lit("gap"), "status_before", "old_status"),
        *(F.lit("stale"), "status_after", "new_status"),
    )
    expected = F.col("expected_status")
    actual = F.col("found_status")
    return (
        windowed.rows.filter(~is_stored_status)
        .select(
            "id",
            "order_id",
            comparisons.alias("problem", "expected_status", "found_status"),
        )
        .filter(expected.isNotNull() & ~expected.eqNullSafe(actual))
        .select(F.col("id").alias("audit_id"), "problem", "order_id", expected, actual)
    )


def run_audit_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the status log and mismatches with the stored order status."""
    return audit_chain_breaks(
        *read_tables(spark, data_dir, "order_audit", "sales_orders")
    )


def negative_stock(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Return products whose stored stock or ledger balance is negative."""
    return (
        products_with_join_key(products)
        .join(compute_ledger_balances(movements), "product_id", "left")
        .filter((F.col("stock") < 0) | (F.col("ledger_net") < 0))
        .select("product_id", "sku", "stock", "ledger_net")
    )


def run_negative_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products with negative stock to investigate before reconciliation."""
    return negative_stock(*read_tables(spark, data_dir, "products", "stock_movements"))
