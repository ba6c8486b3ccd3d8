"""Joins and subqueries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.draws import DEFAULT_SEED, PortableRandom
from tillbook.functions.money import AMOUNT
from tillbook.operators.sampling import join_random
from tillbook.reports.sales import (
    get_category_names,
    customers_with_join_key,
    orders_with_join_key,
    products_with_join_key,
)
from tillbook.sources.dataset import read_table, read_tables
from tillbook.sources.literal import create_literal_df

PAYMENTS_WITH_ORDERS_SQL = """
SELECT p.id, order_id, customer_id, amount, total
FROM payments p JOIN sales_orders o ON o.id = order_id
"""


def payments_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its order's customer ID and total."""
    payments, orders = read_tables(spark, data_dir, "payments", "sales_orders")
    joined = payments.join(orders_with_join_key(orders), "order_id")
    return joined.select("id", "order_id", "customer_id", "amount", "total")


LINES_WITH_CATALOG_SQL = """
SELECT l.id, sku, p.name AS product, c.name AS category, quantity
FROM order_lines l JOIN products p ON p.id = product_id JOIN categories c ON c.id = category_id
"""


def lines_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lines to products and categories. Joins aren't reordered, so the small join is first."""
    lines, products, categories = read_tables(
        spark, data_dir, "order_lines", "products", "categories"
    )
    catalog = products_with_join_key(products).join(
        get_category_names(categories), "category_id"
    )
    return lines.join(catalog, "product_id").select(
        "id", "sku", F.col("name").alias("product"), "category", "quantity"
    )


CATEGORIES_WITH_PARENTS_SQL = """
SELECT child.id, child.name, child.parent_id, parent.name AS parent
FROM categories child JOIN categories parent ON parent.id = child.parent_id
"""


def categories_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join categories to their parents, renaming one side to avoid ambiguous columns."""
    categories = read_table(spark, data_dir, "categories")
    parents = get_category_names(categories).toDF("parent_id", "parent")
    return categories.join(parents, "parent_id").select(
        "id", "name", "parent_id", "parent"
    )


PRICE_LIST_SQL = """
SELECT id, quantity::INTEGER AS quantity, (quantity * price)::DECIMAL(18, 2) AS amount
FROM (SELECT id, price, unnest(generate_series(1, 4)) AS quantity FROM products)
"""


def price_list(spark: SparkSession, data_dir: str, up_to: int = 4) -> DataFrame:
    """Price each product for quantities 1 to ``up_to``, using ``explode`` as a cross join."""
    return (
        read_table(spark, data_dir, "products")
        .withColumn("quantity", F.explode(F.sequence(F.lit(1), F.lit(up_to))))
        .select(
            "id",
            "quantity",
            (F.col("quantity") * F.col("price")).cast(AMOUNT).alias("amount"),
        )
    )


UNSOLD_PRODUCTS_SQL = """
SELECT id, sku, stock FROM products p
WHERE NOT EXISTS (SELECT * FROM order_lines WHERE product_id = p.id)
"""


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unsold products. An anti join can't split a skewed right side, so it is deduplicated."""
    products, lines = read_tables(spark, data_dir, "products", "order_lines")
    sold_ids = lines.select(F.col("product_id").alias("id")).distinct()
    return products.join(sold_ids, "id", "left_anti").select("id", "sku", "stock")


PRICE_GAPS_SQL = """
SELECT id, price, ((SELECT max(price) FROM products) - price)::DECIMAL(18, 2) AS below_dearest
FROM products
"""


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price's difference from the maximum. The scalar subquery is evaluated once."""
    products = read_table(spark, data_dir, "products")
    gap = products.agg(F.max("price")).scalar() - F.col("price")
    return products.select("id", "price", gap.cast(AMOUNT).alias("below_dearest"))


GIVEAWAY_DRAW_SQL = """
SELECT c.id AS customer_id, p.id AS product_id, sku
FROM customers c
JOIN (SELECT *, row_number() OVER (ORDER BY id) - 1 AS place FROM products) p
  ON place = ('0x' || md5('42:giveaway:product_id:' || c.id)[:15])::BIGINT
             % (SELECT nullif(count(*), 0) FROM products)
"""


def giveaway_draw(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each customer a random product. A subquery would pick the same one for every row."""
    customers, products = read_tables(spark, data_dir, "customers", "products")
    return join_random(
        customers_with_join_key(customers).select("customer_id"),
        products_with_join_key(products).select("product_id", "sku"),
        "product_id",
        PortableRandom(seed, "giveaway", "customer_id"),
    )


PAYMENTS_BY_CHANNEL_SQL = """
SELECT channel, count(*) AS payment_count
FROM payments
LEFT JOIN (
    VALUES ('credit_card', 'card'), ('debit_card', 'card'), ('bank_transfer', 'bank'),
           ('cash', 'cash')
) channels (method, channel) USING (method)
GROUP BY channel
"""


def payments_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per channel using an inline lookup table."""
    mapping = {
        "credit_card": "card",
        "debit_card": "card",
        "bank_transfer": "bank",
        "cash": "cash",
    }
    channels = create_literal_df(
        spark, mapping.items(), "method string, channel string"
    )
    payments = read_table(spark, data_dir, "payments").join(channels, "method", "left")
    return payments.groupBy("channel").agg(F.count("*").alias("payment_count"))
