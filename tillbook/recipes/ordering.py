"""Window functions, sorts and limits. Window partitions too large for one task are split."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import micros_between, utc_day
from tillbook.functions.money import from_cents, ratio, to_cents
from tillbook.functions.terms import domain_sort_keys
from tillbook.operators.groups import join_aggregate
from tillbook.operators.ordered import Lag, Rank, number_rows, ordered_groups
from tillbook.quality.audits import mismatched_totals
from tillbook.reports.customers import spend_by_country
from tillbook.schema import PAYMENT_METHODS, PAYMENT_STATUSES
from tillbook.sources.dataset import read_table, read_tables

ORDERS_RANKED_IN_STATUS_SQL = """
SELECT id, status, total, rank() OVER (PARTITION BY status ORDER BY total DESC) AS total_rank
FROM sales_orders
"""


def orders_ranked_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by descending total within each status. Ties share a rank and leave a gap."""
    orders = read_table(spark, data_dir, "sales_orders").select("id", "status", "total")
    return (
        ordered_groups(orders, "status", [-F.col("total")])
        .add(total_rank=Rank("id"))
        .rows
    )


CUSTOMERS_BY_SENIORITY_SQL = """
SELECT id, registered_at, row_number() OVER (ORDER BY registered_at, id) AS customer_no
FROM customers
"""


def customers_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a 1-based row number in registration order."""
    customers = read_table(spark, data_dir, "customers").select("id", "registered_at")
    return number_rows(customers, ["registered_at", "id"], "customer_no")


SPEND_TO_DATE_SQL = """
SELECT id, customer_id, timezone('UTC', ordered_at)::DATE AS day,
       (sum(total) OVER (PARTITION BY customer_id ORDER BY day))::DECIMAL(18, 2) AS spend_to_date
FROM sales_orders
"""


def spend_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's cumulative spend through the end of that day.

    SQL's default window frame includes peer rows, so pre-aggregating by day gives the same sum.
    """
    orders = read_table(spark, data_dir, "sales_orders").withColumn(
        "day", utc_day("ordered_at")
    )
    running_total = F.sum("cents").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    daily = orders.groupBy("customer_id", "day").agg(
        F.sum(to_cents(F.col("total"))).alias("cents")
    )
    return join_aggregate(
        orders,
        daily.withColumn("spend_to_date", from_cents(running_total)),
        ["customer_id", "day"],
    ).select("id", "customer_id", "day", "spend_to_date")


TIME_BETWEEN_ORDERS_SQL = """
SELECT id, customer_id,
       epoch_us(ordered_at)
           - epoch_us(lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at, id))
           AS since_last_us
FROM sales_orders
"""


def time_between_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute microseconds since the customer's previous order, or null for their first order."""
    orders = read_table(spark, data_dir, "sales_orders")
    return (
        ordered_groups(orders, "customer_id", ["ordered_at", "id"])
        .add(previous=Lag("ordered_at"))
        .rows.withColumn("since_last_us", micros_between("ordered_at", "previous"))
        .select("id", "customer_id", "since_last_us")
    )


BUYERS_WITH_COUNTRY_MEAN_SQL = """
SELECT customer_id, country, sum(total)::DECIMAL(18, 2) AS total_spend,
       (((sum(sum(total)) OVER same * 1000)::HUGEINT // count(*) OVER same)::BIGINT
           * 0.001)::DECIMAL(18, 2) AS country_avg
FROM sales_orders JOIN customers c ON c.id = customer_id
GROUP BY customer_id, country
WINDOW same AS (PARTITION BY country)
"""


def buyers_with_country_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's total spend with the average spend per buyer in their country."""
    buyers = spend_by_country(
        *read_tables(spark, data_dir, "customers", "sales_orders")
    )
    avg_spend = ratio(F.col("country_spend"), F.col("country_buyers"))
    return buyers.select(
        "customer_id", "country", "total_spend", avg_spend.alias("country_avg")
    )


CUSTOMER_DIRECTORY_SQL = """
SELECT * FROM customers ORDER BY country NULLS LAST, registered_at DESC, id
"""


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort customers by country (nulls last), then newest first. Spark defaults to nulls first."""
    customers = read_table(spark, data_dir, "customers")
    return customers.orderBy(F.asc_nulls_last("country"), F.desc("registered_at"), "id")


PAYMENT_MIX_SQL = """
SELECT method, status, count(*) AS payment_count
FROM payments
GROUP BY method, status
ORDER BY list_position(['credit_card', 'debit_card', 'bank_transfer', 'cash'], method), method,
         list_position(['pending', 'succeeded', 'failed', 'refunded'], status), status
"""


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by method and status, sorted in declared order rather than alphabetically."""
    return (
        read_table(spark, data_dir, "payments")
        .groupBy("method", "status")
        .agg(F.count("*").alias("payment_count"))
        .orderBy(
            domain_sort_keys("method", PAYMENT_METHODS)
            + domain_sort_keys("status", PAYMENT_STATUSES)
        )
    )


WORST_TOTALS_SQL = """
SELECT order_id, (total - sum(quantity * unit_price))::DECIMAL(18, 2) AS difference
FROM order_lines JOIN sales_orders o ON o.id = order_id
GROUP BY order_id, total
HAVING difference <> 0
ORDER BY abs(difference) DESC, order_id
LIMIT 5
"""


def worst_totals(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the largest order/line total mismatches. A deterministic limit needs a tiebreaker."""
    mismatches = mismatched_totals(
        *read_tables(spark, data_dir, "sales_orders", "order_lines")
    )
    sorted_mismatches = mismatches.orderBy(F.abs("difference").desc(), "order_id")
    return sorted_mismatches.limit(count).select("order_id", "difference")
