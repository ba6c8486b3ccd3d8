"""Scanning, projecting, filtering and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.draws import DEFAULT_SEED
from tillbook.functions.money import from_cents
from tillbook.functions.terms import line_cents, not_cancelled
from tillbook.operators.sampling import sample_rows
from tillbook.schema import SETTLED_STATUSES
from tillbook.sources.dataset import read_table

ALL_ORDERS_SQL = "SELECT id, customer_id, status, total, ordered_at FROM sales_orders"


def all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all orders using the declared schema, without schema inference."""
    return read_table(spark, data_dir, "sales_orders")


LINES_WITH_AMOUNTS_SQL = """
SELECT *, (quantity * unit_price)::DECIMAL(18, 2) AS amount, unit_price = 0 AS free FROM order_lines
"""


def lines_with_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with derived ``amount`` and ``free`` columns added."""
    return read_table(spark, data_dir, "order_lines").withColumns(
        {"amount": from_cents(line_cents()), "free": F.col("unit_price") == 0}
    )


SMALL_BILLABLE_ORDERS_SQL = """
SELECT * FROM sales_orders WHERE status <> 'cancelled' AND total > 0 AND total < 50
"""


def small_billable_orders(
    spark: SparkSession, data_dir: str, below: int = 50
) -> DataFrame:
    """Return non-cancelled orders with ``0 < total < below``. All predicates are pushed down."""
    total = F.col("total")
    orders = read_table(spark, data_dir, "sales_orders")
    return orders.filter(not_cancelled() & (total > 0) & (total < below))


SETTLED_ORDERS_SQL = (
    "SELECT * FROM sales_orders WHERE status IN ('paid', 'shipped', 'delivered')"
)


def settled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose status implies they have been paid."""
    orders = read_table(spark, data_dir, "sales_orders")
    return orders.filter(F.col("status").isin(*SETTLED_STATUSES))


MIXED_REVIEWS_SQL = "SELECT * FROM reviews WHERE rating BETWEEN 2 AND 4"


def mixed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews rated 2 to 4. ``between`` includes both bounds."""
    return read_table(spark, data_dir, "reviews").filter(F.col("rating").between(2, 4))


EXPLAINED_ADJUSTMENTS_SQL = """
SELECT * FROM stock_movements WHERE order_id IS NULL AND reason IS NOT NULL
"""


def explained_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock movements with no order and a non-null reason, including empty strings."""
    movements = read_table(spark, data_dir, "stock_movements")
    return movements.filter(F.col("order_id").isNull() & F.col("reason").isNotNull())


REAL_TRANSITIONS_SQL = (
    "SELECT * FROM order_audit WHERE old_status IS DISTINCT FROM new_status"
)


def real_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit rows where the status changed. ``!=`` would drop rows with a null old status."""
    audit = read_table(spark, data_dir, "order_audit")
    return audit.filter(~F.col("old_status").eqNullSafe(F.col("new_status")))


ORDER_SAMPLE_SQL = """
FROM sales_orders WHERE (('0x' || md5('42:sample:keep:' || id)[:15])::BIGINT >> 7) / 2 ** 53 < 0.35
"""


def order_sample(
    spark: SparkSession, data_dir: str, share: float = 0.35, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample orders. Unlike ``DataFrame.sample``, the result is independent of the file layout."""
    return sample_rows(read_table(spark, data_dir, "sales_orders"), ["id"], share, seed)
