"""Synthetic data generators for the shop's base tables. All random sampling is uniform."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.draws import DEFAULT_SEED, PortableRandom
from tillbook.functions.money import from_cents
from tillbook.operators.mutation import with_defaults
from tillbook.operators.sampling import join_random
from tillbook.schema import CATEGORIES, MONEY, ORDER_STATUSES
from tillbook.sources.dataset import read_table, read_tables
from tillbook.sources.literal import create_literal_df

# Default end timestamp for generated history, fixed so that runs are reproducible.
DEFAULT_NOW = datetime(2025, 1, 1, tzinfo=UTC)

# The demo shop's category tree, as (id, name, parent_id).
DEMO_CATEGORIES = (
    (1, "Electrónica", None),
    (2, "Ropa", None),
    (3, "Hogar", None),
    (4, "Deportes", None),
    (5, "Celulares", 1),
    (6, "Laptops", 1),
    (7, "Audio", 1),
    (8, "Ropa Hombre", 2),
    (9, "Ropa Mujer", 2),
    (10, "Muebles", 3),
    (11, "Cocina", 3),
    (12, "Fitness", 4),
    (13, "Ciclismo", 4),
    (14, "Accesorios para celulares", 5),
    (15, "Fundas y protectores", 5),
    (16, "Accesorios para laptops", 6),
)

# The countries that the demo shop sells to.
DEMO_COUNTRIES = ("Colombia", "México", "Argentina", "Chile", "Perú", "España")

_ROWS_PER_TASK = 2_000_000


def generate_id_range(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Return a DataFrame with an ``id`` column ranging from ``first`` to ``last``, inclusive."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (last - first) // _ROWS_PER_TASK
    )
    return spark.range(first, last + 1, numPartitions=num_partitions)


def generate_categories(spark: SparkSession, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Generate the 16 demo categories as a three-level hierarchy."""
    categories = create_literal_df(
        spark, DEMO_CATEGORIES, "id long, name string, parent_id long"
    )
    return with_defaults(categories, CATEGORIES, now)


def generate_customers(
    spark: SparkSession,
    count: int,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Generate customers with unique emails, registered in the two years up to ``now``."""
    rng = PortableRandom(seed, "customers", "id")
    return generate_id_range(spark, 1, count).select(
        "id",
        F.concat(F.lit("cliente"), "id", F.lit("@example.com")).alias("email"),
        F.concat(F.lit("Cliente Demo "), "id").alias("name"),
        rng.choice("country", DEMO_COUNTRIES).alias("country"),
        rng.time_before("registered_at", F.lit(now), timedelta(days=730)).alias(
            "registered_at"
        ),
    )


def run_generate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate customers using the customer count from ``data_dir``."""
    return generate_customers(spark, read_table(spark, data_dir, "customers").count())


def generate_products(
    categories: DataFrame,
    count: int,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Generate products assigned to random categories at any level of the hierarchy.

    Prices range from 10 to 500, and cost is 40% to 70% of the price.
    """
    rng = PortableRandom(seed, "products", "id")
    price_cents = rng.integer("price", 10_00, 500_00)
    cost_cents = F.round(price_cents * (0.4 + 0.3 * rng.fraction("cost"))).cast("long")
    sku_digits = F.lpad("id", F.greatest(F.length("id"), F.lit(5)), F.lit("0"))
    product_ids = generate_id_range(categories.sparkSession, 1, count)
    category_ids = categories.select(F.col("id").alias("category_id"))
    return join_random(product_ids, category_ids, "category_id", rng).select(
        "id",
        F.concat(F.lit("SKU-"), sku_digits).alias("sku"),
        F.concat(F.lit("Producto Demo "), "id").alias("name"),
        "category_id",
        from_cents(price_cents).cast(MONEY).alias("price"),
        from_cents(cost_cents).cast(MONEY).alias("cost"),
        rng.integer("stock", 0, 199).cast("int").alias("stock"),
        rng.chance("active", 0.9).alias("active"),
        rng.time_before("created_at", F.lit(now), timedelta(days=600)).alias(
            "created_at"
        ),
    )


def run_generate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate products using the categories and product count from ``data_dir``."""
    products, categories = read_tables(spark, data_dir, "products", "categories")
    return generate_products(categories, products.count())


def generate_orders(
    customers: DataFrame,
    count: int,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Generate orders placed in the year up to ``now``. Totals are 0 until lines are added."""
    rng = PortableRandom(seed, "sales_orders", "id")
    order_ids = generate_id_range(customers.sparkSession, 1, count)
    customer_ids = customers.select(F.col("id").alias("customer_id"))
    return join_random(order_ids, customer_ids, "customer_id", rng).select(
        "id",
        "customer_id",
        rng.choice("status", ORDER_STATUSES).alias("status"),
        F.lit(0).cast(MONEY).alias("total"),
        rng.time_before("ordered_at", F.lit(now), timedelta(days=365)).alias(
            "ordered_at"
        ),
    )


def run_generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate orders using the customers and order count from ``data_dir``."""
    orders, customers = read_tables(spark, data_dir, "sales_orders", "customers")
    return generate_orders(customers, orders.count())


def generate_order_lines(
    orders: DataFrame, products: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate 1-5 lines per order, each for 1-4 units of a random product at its list price."""
    line_count = (
        PortableRandom(seed, "order_lines", "id").integer("count", 1, 5).cast("int")
    )
    line_keys = orders.select(
        F.col("id").alias("order_id"),
        F.explode(F.sequence(F.lit(1), line_count)).alias("line_no"),
    )
    rng = PortableRandom(seed, "order_lines", "order_id", "line_no")
    prices = products.select(
        F.col("id").alias("product_id"), F.col("price").alias("unit_price")
    )
    return join_random(line_keys, prices, "product_id", rng).select(
        "order_id",
        "line_no",
        "product_id",
        rng.integer("quantity", 1, 4).cast("int").alias("quantity"),
        "unit_price",
    )


def run_generate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate new order lines using the orders and products from ``data_dir``."""
    return generate_order_lines(
        *read_tables(spark, data_dir, "sales_orders", "products")
    )
