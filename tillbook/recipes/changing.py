"""Updates, deletes and rewrites. Only the last two recipes publish; the rest are dry runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.deletion import delete_rows
from tillbook.operators.mutation import update_from, update_rows, update_where
from tillbook.schema import CATEGORIES, CUSTOMERS, SALES_ORDERS
from tillbook.sources.dataset import Dataset, read_table, read_tables
from tillbook.sources.layout import ClusteredLayout
from tillbook.sources.partitions import partition_by_id

EMPTY_ORDERS_CANCELLED_SQL = """
SELECT * REPLACE (if(status = 'pending' AND total = 0, 'cancelled', status) AS status)
FROM sales_orders
"""


def empty_orders_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, marking pending orders with a zero total as cancelled."""
    should_cancel = (F.col("status") == "pending") & (F.col("total") == 0)
    orders = read_table(spark, data_dir, "sales_orders")
    return update_where(orders, should_cancel, status=F.lit("cancelled"))


STATUSES_FROM_LOG_SQL = """
SELECT o.* REPLACE (coalesce(logged, status) AS status)
FROM sales_orders o
LEFT JOIN (
    SELECT order_id, last(new_status ORDER BY changed_at, id) AS logged
    FROM order_audit
    GROUP BY order_id
) ON order_id = o.id
"""


def statuses_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their latest audit log status. Orders without audit rows are unchanged."""
    orders, audit = read_tables(spark, data_dir, "sales_orders", "order_audit")
    latest = audit.groupBy("order_id").agg(
        F.max_by("new_status", F.struct("changed_at", "id"))
    )
    return update_from(
        orders, latest.toDF("id", "logged"), "id", status=F.col("logged")
    )


CUSTOMERS_SAFE_FROM_DELETION_SQL = """
SELECT c.id, count(*) AS blocking_orders
FROM customers c JOIN sales_orders ON customer_id = c.id
GROUP BY c.id
"""


def customers_safe_from_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that can't be deleted, with the number of orders referencing each."""
    dataset = Dataset.open(spark, data_dir)
    requests = delete_rows(
        dataset, CUSTOMERS, F.lit(True), skip_protected=True
    ).requests
    rejected = requests.filter(~F.col("deleted"))
    return rejected.select("id", F.col("sales_orders").alias("blocking_orders"))


FREE_ORDER_DELETION_REACH_SQL = """
WITH reached (table_name, action, order_id) AS (
    SELECT 'sales_orders', 'deleted', id FROM sales_orders
    UNION ALL SELECT 'order_lines', 'deleted', order_id FROM order_lines
    UNION ALL SELECT 'payments', 'deleted', order_id FROM payments
    UNION ALL SELECT 'order_audit', 'deleted', order_id FROM order_audit
    UNION ALL SELECT 'stock_movements', 'unlinked', order_id FROM stock_movements
)
SELECT table_name, action, count(*) AS row_count
FROM reached
WHERE order_id IN (SELECT id FROM sales_orders WHERE total = 0)
GROUP BY ALL
"""


def free_order_deletion_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per table that a cascading delete of zero-total orders would affect."""
    deletion = delete_rows(
        Dataset.open(spark, data_dir), SALES_ORDERS, F.col("total") == 0
    )
    return deletion.effects.groupBy("table_name", "action").agg(
        F.count("*").alias("row_count")
    )


TREE_WITHOUT_EMPTY_ROOTS_SQL = """
WITH deleted AS (
    SELECT id FROM categories WHERE parent_id IS NULL EXCEPT SELECT category_id FROM products
)
SELECT * REPLACE (if(parent_id IN (FROM deleted), NULL, parent_id) AS parent_id)
FROM categories
WHERE id NOT IN (FROM deleted)
"""


def tree_without_empty_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories after deleting roots with no products. Their children become roots."""
    dataset = Dataset.open(spark, data_dir)
    is_root = F.col("parent_id").isNull()
    return delete_rows(dataset, CATEGORIES, is_root, skip_protected=True).tables[
        "categories"
    ]


PRICES_FROM_LAST_SALE_SQL = """
SELECT p.* REPLACE (charged AS price)
FROM products p
JOIN (
    SELECT product_id, arg_max(unit_price, id) AS charged
    FROM order_lines
    WHERE unit_price > 0
    GROUP BY product_id
) ON product_id = p.id
WHERE charged IS DISTINCT FROM price
"""


def prices_from_last_sale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set list prices to the last price charged, per partition, and return the updated products."""
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    partition_by_id(draft, "products")
    priced_lines = draft["order_lines"].filter(F.col("unit_price") > 0)
    latest = (
        priced_lines.groupBy("product_id")
        .agg(F.max_by("unit_price", "id"))
        .toDF("id", "charged")
    )
    updated_products = update_rows(draft, "products", latest, price=F.col("charged"))
    draft.publish()
    return updated_products


AUDIT_CLUSTERED_BY_ORDER_SQL = "SELECT * FROM order_audit"


def audit_clustered_by_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the audit log clustered by ``order_id`` for point lookups, like adding an index."""
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    draft.replace("order_audit", draft["order_audit"], ClusteredLayout("order_id"))
    return draft.publish()["order_audit"]
