"""Revenue trend reports. Cancelled orders are excluded, and months without sales have no row.

Sales are pre-aggregated, so each window partition holds one row per month or per country.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import utc_month
from tillbook.functions.money import AMOUNT, from_cents, percent, percent_change
from tillbook.functions.terms import not_cancelled
from tillbook.operators.skew import repartition_parent
from tillbook.reports.sales import (
    customers_with_join_key,
    orders_with_join_key,
    aggregate_lines_by_order,
)
from tillbook.sources.dataset import read_tables


def month_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and ``revenue`` per UTC ``month``."""
    return (
        _get_non_cancelled_order_sums(orders, lines)
        .groupBy("month")
        .agg(
            F.sum("line_count").alias("line_count"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
    )


def cumulative_revenue(*partition_cols: str) -> Column:
    """Return a window expression for the running total of ``revenue``, ordered by ``month``."""
    return (
        F.sum("revenue")
        .over(Window.partitionBy(*partition_cols).orderBy("month"))
        .cast(AMOUNT)
    )


def monthly_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute monthly revenue, its running total and its percent change.

    The change is relative to the previous month that had sales.
    """
    return (
        month_totals(orders, lines)
        .select(
            "month",
            "revenue",
            cumulative_revenue().alias("cumulative_revenue"),
            _revenue_percent_change().alias("pct_change"),
        )
        .orderBy("month")
    )


def run_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shop's monthly revenue trend."""
    return monthly_revenue(*read_tables(spark, data_dir, "sales_orders", "order_lines"))


def monthly_revenue_by_country(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute the revenue trend by customer country, with its share of each month's revenue."""
    month_revenue = F.sum("revenue").over(Window.partitionBy("month"))
    return (
        _get_non_cancelled_order_sums(orders, lines)
        .join(customers_with_join_key(customers), "customer_id")
        .groupBy("country", "month")
        .agg(from_cents(F.sum("cents")).alias("revenue"))
        .select(
            "*",
            cumulative_revenue("country").alias("cumulative_revenue"),
            _revenue_percent_change("country").alias("pct_change"),
            percent(F.col("revenue"), month_revenue).alias("share_pct"),
        )
    )


def run_monthly_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly revenue trend by country, to identify growing markets."""
    return monthly_revenue_by_country(
        *read_tables(spark, data_dir, "customers", "sales_orders", "order_lines")
    )


def _get_non_cancelled_order_sums(orders: DataFrame, lines: DataFrame) -> DataFrame:
    non_cancelled_orders = (
        orders_with_join_key(orders)
        .filter(not_cancelled())
        .withColumn("month", utc_month("ordered_at"))
    )
    return aggregate_lines_by_order(lines).join(
        repartition_parent(non_cancelled_orders, "order_id", lines), "order_id"
    )


def _revenue_percent_change(*partition_cols: str) -> Column:
    previous_revenue = F.lag("revenue").over(
        Window.partitionBy(*partition_cols).orderBy("month")
    )
    return percent_change(F.col("revenue"), previous_revenue)
