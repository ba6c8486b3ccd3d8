"""Base views of orders and order lines, shared by most reports and jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import utc_month
from tillbook.functions.money import from_cents
from tillbook.functions.terms import line_cents, not_cancelled, revenue
from tillbook.operators.skew import salted_join


def orders_with_join_key(orders: DataFrame) -> DataFrame:
    """Rename ``id`` to the join key ``order_id``."""
    return orders.withColumnRenamed("id", "order_id")


def products_with_join_key(products: DataFrame) -> DataFrame:
    """Rename ``id`` to the join key ``product_id``."""
    return products.withColumnRenamed("id", "product_id")


def customers_with_join_key(customers: DataFrame) -> DataFrame:
    """Rename ``id`` to the join key ``customer_id``."""
    return customers.withColumnRenamed("id", "customer_id")


def get_category_names(categories: DataFrame) -> DataFrame:
    """Return a lookup table from ``category_id`` to its name, ``category``."""
    return categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category")
    )


def join_lines_to_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join order lines to their orders, renaming the line's ``id`` to ``line_id``."""
    keyed_lines = lines.withColumnRenamed("id", "line_id")
    return salted_join(keyed_lines, orders_with_join_key(orders), "order_id", "line_id")


def get_non_cancelled_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order lines joined to their orders, excluding cancelled orders."""
    return join_lines_to_orders(lines, orders.filter(not_cancelled()))


def aggregate_lines_by_order(lines: DataFrame) -> DataFrame:
    """Pre-aggregate ``line_count`` and ``cents`` per ``order_id`` to avoid join skew."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum(line_cents()).alias("cents")
    )


def aggregate_lines_by_product(lines: DataFrame) -> DataFrame:
    """Pre-aggregate ``units_sold`` and ``revenue`` per ``product_id`` to avoid join skew."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), revenue().alias("revenue")
    )


def sales_facts(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Build a denormalized fact table with one row per order line.

    Lines with unmatched foreign keys are kept, with nulls for the missing attributes. Orders and
    products are enriched first, so the lines go through two joins instead of four.
    """
    keyed_customers = customers_with_join_key(customers)
    category_names = get_category_names(categories)
    enriched_orders = salted_join(
        orders_with_join_key(orders), keyed_customers, "customer_id", "order_id", "left"
    )
    enriched_products = salted_join(
        products_with_join_key(products),
        category_names,
        "category_id",
        "product_id",
        "left",
    )
    lines_with_orders = salted_join(lines, enriched_orders, "order_id", "id", "left")
    return salted_join(
        lines_with_orders, enriched_products, "product_id", "id", "left", lines
    ).select(
        F.col("id").alias("line_id"),
        "order_id",
        utc_month("ordered_at").alias("month"),
        "status",
        "customer_id",
        "country",
        "product_id",
        "sku",
        "category_id",
        "category",
        "quantity",
        from_cents(line_cents()).alias("revenue"),
    )
