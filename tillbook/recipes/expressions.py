"""Scalar expressions on strings, numbers and timestamps."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import to_micros, add_micros, utc_month
from tillbook.functions.draws import DEFAULT_SEED, PortableRandom
from tillbook.functions.money import AMOUNT, percent
from tillbook.functions.rules import cast_to_domain
from tillbook.schema import MONEY, ORDER_STATUSES
from tillbook.sources.dataset import read_table

CUSTOMER_LABELS_SQL = """
SELECT id, '#' || id || ' ' || name || ', ' || country AS label FROM customers
"""


def customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build address labels. A null country gives a null label; ``concat_ws`` would skip nulls."""
    label = F.concat(F.lit("#"), "id", F.lit(" "), "name", F.lit(", "), "country")
    return read_table(spark, data_dir, "customers").select("id", label.alias("label"))


INVOICE_NUMBERS_SQL = """
SELECT id, 'INV-' || repeat('0', 5 - length(id::VARCHAR)) || id AS invoice_no FROM sales_orders
"""


def invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad order IDs to at least five digits. Fixed-width ``lpad`` would truncate long IDs."""
    padded_id = F.lpad("id", F.greatest(F.length("id"), F.lit(5)), F.lit("0"))
    orders = read_table(spark, data_dir, "sales_orders")
    return orders.select("id", F.concat(F.lit("INV-"), padded_id).alias("invoice_no"))


STOCK_VALUATION_SQL = """
SELECT id, (stock * cost)::DECIMAL(18, 2) AS at_cost,
       (stock * (price - cost))::DECIMAL(18, 2) AS unearned_margin
FROM products
"""


def stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's stock value at cost and unrealized margin, in decimal arithmetic."""
    stock = F.col("stock")
    price = F.col("price")
    cost = F.col("cost")
    return read_table(spark, data_dir, "products").select(
        "id",
        (stock * cost).cast(AMOUNT).alias("at_cost"),
        (stock * (price - cost)).cast(AMOUNT).alias("unearned_margin"),
    )


SALE_PRICES_SQL = """
SELECT id, price, round(price * 0.85, 2)::DECIMAL(10, 2) AS sale_price FROM products
"""


def sale_prices(
    spark: SparkSession, data_dir: str, factor: Decimal = Decimal("0.85")
) -> DataFrame:
    """Compute discounted prices. ``round`` rounds half away from zero, ``bround`` half to even."""
    sale_price = F.round(F.col("price") * F.lit(factor), 2).cast(MONEY)
    products = read_table(spark, data_dir, "products")
    return products.select("id", "price", sale_price.alias("sale_price"))


PRICE_BANDS_SQL = """
SELECT (floor(price * 0.1) * 10)::INTEGER AS band_from, count(*) AS product_count
FROM products
GROUP BY band_from
"""


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per price band of width 10."""
    band = (F.floor(F.col("price") / 10) * 10).cast("int").alias("band_from")
    products = read_table(spark, data_dir, "products")
    return products.groupBy(band).agg(F.count("*").alias("product_count"))


ORDERS_FOR_BOOKKEEPING_SQL = """
SELECT id::VARCHAR AS order_no, total::VARCHAR AS total_text, total::INTEGER AS whole_total, status,
       status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled') AS is_stray_status
FROM sales_orders
"""


def orders_for_bookkeeping(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast order columns to strings and integers, and validate the status.

    Spark's integer cast truncates where SQL's rounds, and Spark has no enum type to cast to. An
    invalid status raises an error if ``strict`` is set; otherwise it is kept and flagged.
    """
    status = F.col("status")
    return read_table(spark, data_dir, "sales_orders").select(
        F.col("id").cast("string").alias("order_no"),
        F.col("total").cast("string").alias("total_text"),
        F.round("total").cast("int").alias("whole_total"),
        (cast_to_domain(status, ORDER_STATUSES) if strict else status).alias("status"),
        (~status.isin(*ORDER_STATUSES)).alias("is_stray_status"),
    )


AVAILABILITY_SQL = """
SELECT id,
       CASE WHEN NOT active THEN 'retired' WHEN stock <= 0 THEN 'sold out'
            WHEN stock < 10 THEN 'low' ELSE 'in stock' END AS availability
FROM products
"""


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each product with its availability, using the first matching condition."""
    label = (
        F.when(~F.col("active"), "retired")
        .when(F.col("stock") <= 0, "sold out")
        .when(F.col("stock") < 10, "low")
        .otherwise("in stock")
    )
    return read_table(spark, data_dir, "products").select(
        "id", label.alias("availability")
    )


MARKUPS_SQL = """
SELECT id,
       (((price - cost)::DECIMAL(28, 2) * 10000000)::BIGINT // nullif((cost * 100)::BIGINT, 0)
           * 0.001)::DECIMAL(18, 2) AS markup_pct
FROM products
"""


def markups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute markup as a percentage of cost. Zero cost gives null, not a divide-by-zero error."""
    markup = percent(F.col("price") - F.col("cost"), F.col("cost"))
    return read_table(spark, data_dir, "products").select(
        "id", markup.alias("markup_pct")
    )


SIGN_UPS_PER_MONTH_SQL = """
SELECT date_trunc('month', timezone('UTC', registered_at))::DATE AS month, count(*) AS sign_ups
FROM customers
GROUP BY month
"""


def sign_ups_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups per UTC month. Avoids ``date_trunc``, which uses the session time zone."""
    customers = read_table(spark, data_dir, "customers")
    return (
        customers.groupBy(utc_month("registered_at")).count().toDF("month", "sign_ups")
    )


PAYMENT_DEADLINES_SQL = """
SELECT id, ordered_at + INTERVAL 36 HOUR AS remind_at, ordered_at + INTERVAL 48 HOUR AS due_at
FROM sales_orders
"""


def payment_deadlines(
    spark: SparkSession, data_dir: str, term: timedelta = timedelta(days=2)
) -> DataFrame:
    """Compute each order's payment deadline and a reminder time at 75% of the payment term."""
    return read_table(spark, data_dir, "sales_orders").select(
        "id",
        add_micros("ordered_at", to_micros(term * 0.75)).alias("remind_at"),
        add_micros("ordered_at", to_micros(term)).alias("due_at"),
    )


EXPERIMENT_GROUPS_SQL = """
SELECT id, (('0x' || md5('42:experiment:group:' || id)[:15])::BIGINT >> 7) / 2 ** 53 AS draw,
       draw < 0.5 AS treated
FROM customers
"""


def experiment_groups(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split customers into treatment and control groups using a deterministic uniform draw."""
    random_value = PortableRandom(seed, "experiment", "id").fraction("group")
    customers = read_table(spark, data_dir, "customers")
    return customers.select(
        "id", random_value.alias("draw"), (random_value < 0.5).alias("treated")
    )


RATINGS_IN_WORDS_SQL = """
SELECT id, rating, if(rating >= 1, ['bad', 'poor', 'fair', 'good', 'great'][rating], NULL) AS word
FROM reviews
"""


def ratings_in_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map ratings to labels. ``get`` returns null when out of bounds, like SQL, but is 0-based."""
    label = F.get(F.lit(["bad", "poor", "fair", "good", "great"]), F.col("rating") - 1)
    return read_table(spark, data_dir, "reviews").select(
        "id", "rating", label.alias("word")
    )
