"""Lookups by key. Predicate pushdown lets the Parquet scan skip most of a clustered table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.dataset import read_table


def orders_for_customer(
    spark: SparkSession, data_dir: str, customer_id: int = 123
) -> DataFrame:
    """Return all orders for a customer, regardless of status."""
    return read_table(spark, data_dir, "sales_orders").filter(
        F.col("customer_id") == customer_id
    )


def lines_for_product(
    spark: SparkSession, data_dir: str, product_id: int = 55
) -> DataFrame:
    """Return all order lines for a product, including those of cancelled or missing orders."""
    return read_table(spark, data_dir, "order_lines").filter(
        F.col("product_id") == product_id
    )


def products_in_category(
    spark: SparkSession, data_dir: str, category_id: int = 7
) -> DataFrame:
    """Return the products assigned directly to a category, excluding its subcategories."""
    return read_table(spark, data_dir, "products").filter(
        F.col("category_id") == category_id
    )


def lines_for_order(spark: SparkSession, data_dir: str, order_id: int = 1) -> DataFrame:
    """Return all lines for an order, even if the order itself is missing."""
    return read_table(spark, data_dir, "order_lines").filter(
        F.col("order_id") == order_id
    )
