"""Derive synthetic payments, stock movements and reviews from orders, order lines and products."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.draws import DEFAULT_SEED, PortableRandom
from tillbook.operators.groups import first_per_group
from tillbook.operators.sampling import sample_rows
from tillbook.reports.sales import join_lines_to_orders
from tillbook.schema import ID, PAYMENT_METHODS, SETTLED_STATUSES
from tillbook.sources.dataset import read_table, read_tables
from tillbook.synthetic.generators import DEFAULT_NOW

RESTOCKS_PER_PRODUCT = 3
REVIEW_SAMPLE_FRACTION = 0.35

# Values for the reason column of generated stock movements.
SALE_REASON_PREFIX = "Venta - Pedido #"
RESTOCK_REASON = "Reabastecimiento de proveedor"

REVIEW_COMMENTS = (
    "Just what I was looking for",
    "Does the job",
    "Sturdy and well packed",
    "Smaller than it looks in the photos",
    "Stopped working after a week",
    None,
)


def derive_payments(orders: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one full payment for each order with a positive total.

    Each payment is dated within two days after the order and is consistent with the order status.
    """
    rng = PortableRandom(seed, "payments", "id")
    payment_status = (
        F.when(F.col("status").isin(*SETTLED_STATUSES), "succeeded")
        .when(
            F.col("status") == "cancelled", rng.choice("status", ("failed", "refunded"))
        )
        .otherwise("pending")
    )
    return orders.filter(F.col("total") > 0).select(
        F.col("id").alias("order_id"),
        F.col("status").alias("order_status"),
        F.col("total").alias("amount"),
        rng.choice("method", PAYMENT_METHODS).alias("method"),
        payment_status.alias("status"),
        rng.time_after("paid_at", "ordered_at", timedelta(days=2)).alias("paid_at"),
    )


def run_derive_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a payment backfill for the orders in ``data_dir``."""
    return derive_payments(read_table(spark, data_dir, "sales_orders"))


def derive_sale_movements(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Generate one outbound stock movement per order line, using the order timestamp.

    Includes lines from cancelled orders and drops lines with no matching order.
    """
    return join_lines_to_orders(order_lines, orders).select(
        "line_id",
        "product_id",
        F.lit("out").alias("kind"),
        "quantity",
        F.concat(F.lit(SALE_REASON_PREFIX), "order_id").alias("reason"),
        "order_id",
        F.col("ordered_at").alias("moved_at"),
    )


def run_derive_sale_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a backfill of outbound stock movements for the order lines in ``data_dir``."""
    return derive_sale_movements(
        *read_tables(spark, data_dir, "order_lines", "sales_orders")
    )


def derive_restocks(
    products: DataFrame, seed: int = DEFAULT_SEED, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Generate three restocks per product, each of 20-119 units, in the 400 days up to ``now``."""
    rng = PortableRandom(seed, "restocks", "id", "restock_no")
    restock_numbers = F.sequence(F.lit(1), F.lit(RESTOCKS_PER_PRODUCT))
    return products.select("id", F.explode(restock_numbers).alias("restock_no")).select(
        F.col("id").alias("product_id"),
        "restock_no",
        F.lit("in").alias("kind"),
        rng.integer("quantity", 20, 119).cast("int").alias("quantity"),
        F.lit(RESTOCK_REASON).alias("reason"),
        F.lit(None).cast(ID).alias("order_id"),
        rng.time_before("moved_at", F.lit(now), timedelta(days=400)).alias("moved_at"),
    )


def run_derive_restocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a backfill of supplier restocks for the products in ``data_dir``."""
    return derive_restocks(read_table(spark, data_dir, "products"))


def sample_order_lines(
    order_lines: DataFrame,
    seed: int = DEFAULT_SEED,
    fraction: float = REVIEW_SAMPLE_FRACTION,
) -> DataFrame:
    """Return a deterministic Bernoulli sample, selecting each order line independently."""
    return sample_rows(order_lines, ["id"], fraction, seed)


def run_sample_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of about 35% of the order lines in ``data_dir``."""
    return sample_order_lines(read_table(spark, data_dir, "order_lines"))


def derive_reviews(
    order_lines: DataFrame, orders: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate reviews for a sample of order lines, deduplicated by product and customer.

    Each review is dated within 20 days after the order.
    """
    rng = PortableRandom(seed, "reviews", "line_id")
    sampled = join_lines_to_orders(
        sample_order_lines(order_lines, seed), orders
    ).select("product_id", "customer_id", "line_id", "ordered_at")
    deduped = first_per_group(
        sampled, ["product_id", "customer_id"], [rng.bits("pick"), "line_id"]
    )
    return deduped.select(
        "product_id",
        "customer_id",
        "line_id",
        rng.integer("rating", 1, 5).cast("short").alias("rating"),
        rng.choice("comment", REVIEW_COMMENTS).alias("comment"),
        rng.time_after("reviewed_at", "ordered_at", timedelta(days=20)).alias(
            "reviewed_at"
        ),
    )


def run_derive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a review backfill for the purchases in ``data_dir``."""
    return derive_reviews(*read_tables(spark, data_dir, "order_lines", "sales_orders"))
