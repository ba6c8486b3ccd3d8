"""Aggregations. All use map-side partial aggregation, so hot keys don't cause skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import utc_month
from tillbook.functions.money import amount_sum
from tillbook.operators.groups import first_per_group
from tillbook.reports.inventory import compute_ledger_balances
from tillbook.reports.products import mean_rating
from tillbook.reports.sales import aggregate_lines_by_product
from tillbook.sources.dataset import read_table

MOVEMENTS_PER_KIND_SQL = """
SELECT kind, count(*) AS movement_count FROM stock_movements GROUP BY kind
"""


def movements_per_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound and outbound stock movements."""
    movements = read_table(spark, data_dir, "stock_movements")
    return movements.groupBy("kind").agg(F.count("*").alias("movement_count"))


SALES_PER_PRODUCT_SQL = """
SELECT product_id, sum(quantity)::BIGINT AS units_sold,
       sum(quantity * unit_price)::DECIMAL(18, 2) AS revenue
FROM order_lines
GROUP BY product_id
"""


def sales_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold and exact revenue for each product with sales."""
    return aggregate_lines_by_product(read_table(spark, data_dir, "order_lines"))


NET_PER_PRODUCT_SQL = """
SELECT product_id, sum(if(kind = 'in', 1, -1) * quantity::BIGINT)::BIGINT AS ledger_net
FROM stock_movements
GROUP BY product_id
"""


def net_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inbound minus outbound units for each product with stock movements."""
    return compute_ledger_balances(read_table(spark, data_dir, "stock_movements"))


OVERALL_RATING_SQL = """
SELECT ((sum(rating) * 1000 // count(*))::BIGINT * 0.001)::DECIMAL(7, 2) AS avg_rating FROM reviews
"""


def overall_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating as a decimal. ``avg`` on an integer column would return a double."""
    return read_table(spark, data_dir, "reviews").agg(mean_rating().alias("avg_rating"))


LONGEST_ORDER_SQL = """
SELECT max(n) AS most_lines FROM (SELECT count(*) AS n FROM order_lines GROUP BY order_id)
"""


def longest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum line count of any order using a two-level aggregation."""
    line_counts = read_table(spark, data_dir, "order_lines").groupBy("order_id").count()
    return line_counts.agg(F.max("count").alias("most_lines"))


BUYERS_PER_MONTH_SQL = """
SELECT date_trunc('month', timezone('UTC', ordered_at))::DATE AS month,
       count(DISTINCT customer_id) AS buyers
FROM sales_orders
GROUP BY month
"""


def buyers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count of distinct customers who ordered in each month."""
    orders = read_table(spark, data_dir, "sales_orders")
    orders_by_month = orders.groupBy(utc_month("ordered_at").alias("month"))
    return orders_by_month.agg(F.count_distinct("customer_id").alias("buyers"))


PRICES_CHARGED_SQL = "SELECT DISTINCT product_id, unit_price FROM order_lines"


def prices_charged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct unit prices at which each product was sold."""
    return (
        read_table(spark, data_dir, "order_lines")
        .select("product_id", "unit_price")
        .distinct()
    )


ORDERS_CHARGED_REPEATEDLY_SQL = """
SELECT order_id, count(*) AS charges, sum(amount)::DECIMAL(18, 2) AS charged
FROM payments
WHERE status = 'succeeded'
GROUP BY order_id
HAVING count(*) > 1
"""


def orders_charged_repeatedly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with multiple successful payments. A filter after ``agg`` acts as ``HAVING``."""
    return (
        read_table(spark, data_dir, "payments")
        .filter(F.col("status") == "succeeded")
        .groupBy("order_id")
        .agg(F.count("*").alias("charges"), amount_sum("amount").alias("charged"))
        .filter(F.col("charges") > 1)
    )


FIRST_ORDERS_SQL = """
SELECT DISTINCT ON (customer_id) customer_id, id, status, total, ordered_at
FROM sales_orders
ORDER BY customer_id, ordered_at, id
"""


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest order. ``dropDuplicates`` would keep an arbitrary one."""
    orders = read_table(spark, data_dir, "sales_orders")
    return first_per_group(orders, ["customer_id"], ["ordered_at", "id"])
