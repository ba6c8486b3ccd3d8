"""Customer spend, retention and purchase reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import month_diff, utc_month
from tillbook.functions.money import amount_sum, percent, ratio
from tillbook.functions.terms import not_cancelled
from tillbook.operators.groups import first_per_group, with_group_aggregates
from tillbook.reports.sales import customers_with_join_key, join_lines_to_orders
from tillbook.sources.dataset import read_tables


def spend_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each buyer's ``total_spend`` along with ``country_spend`` and ``country_buyers``.

    Spend is the sum of stored order totals across all statuses. Null countries form one group.
    """
    customer_spend = orders.groupBy("customer_id").agg(
        amount_sum("total").alias("total_spend")
    )
    return with_group_aggregates(
        customer_spend.join(customers_with_join_key(customers), "customer_id"),
        ["country"],
        spread_by="customer_id",
        country_spend=(F.sum, "total_spend"),
        country_buyers=(F.sum, F.lit(1)),
    )


def customers_above_country_avg(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers whose spend is strictly above the average per buyer in their country.

    The filter multiplies instead of dividing to avoid rounding the average.
    """
    country_spend = F.col("country_spend")
    country_buyers = F.col("country_buyers")
    return (
        spend_by_country(customers, orders)
        .filter(F.col("total_spend") * country_buyers > country_spend)
        .withColumn("country_avg", ratio(country_spend, country_buyers))
        .select("customer_id", "name", "country", "total_spend", "country_avg")
        .orderBy(F.asc_nulls_last("country"), F.desc("total_spend"), "customer_id")
    )


def run_customers_above_country_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers who spend more than their country's average."""
    return customers_above_country_avg(
        *read_tables(spark, data_dir, "customers", "sales_orders")
    )


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly buyers, orders and spend for each registration-month cohort.

    Orders are pre-aggregated to one row per customer and month, so the row count equals the
    distinct buyer count.
    """
    cohorts = customers_with_join_key(customers).withColumn(
        "cohort_month", utc_month("registered_at")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    buyer_pct = percent(F.col("buyers"), F.col("cohort_size")).cast("decimal(5,2)")
    return (
        orders.filter(not_cancelled())
        .groupBy("customer_id", utc_month("ordered_at").alias("month"))
        .agg(F.count("*").alias("order_count"), amount_sum("total").alias("spend"))
        .join(cohorts, "customer_id")
        .groupBy(
            "cohort_month", month_diff("month", "cohort_month").alias("months_since")
        )
        .agg(
            F.count("*").alias("buyers"),
            F.sum("order_count").alias("order_count"),
            amount_sum("spend").alias("spend"),
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buyers",
            "order_count",
            "spend",
        )
        .withColumn("buyer_pct", buyer_pct)
    )


def run_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention by monthly cohort."""
    return customer_cohorts(*read_tables(spark, data_dir, "customers", "sales_orders"))


def first_purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the first purchase and total purchase count for each product and customer."""
    purchases = join_lines_to_orders(lines, orders).select(
        "product_id",
        "customer_id",
        "line_id",
        "order_id",
        "ordered_at",
        "quantity",
        "unit_price",
    )
    return first_per_group(
        purchases,
        keys=["product_id", "customer_id"],
        order=["ordered_at", "line_id"],
        purchase_count=F.count("*"),
    )


def run_first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report purchases deduplicated by product and customer, keeping the earliest."""
    return first_purchases(*read_tables(spark, data_dir, "order_lines", "sales_orders"))
