"""Unions, common table expressions and generated series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.fixpoint import fixpoint
from tillbook.operators.groups import union_all
from tillbook.sources.dataset import read_table, read_tables
from tillbook.synthetic.generators import generate_id_range

ORDER_TIMELINE_SQL = """
SELECT id AS order_id, 'placed' AS event, ordered_at AS happened_at FROM sales_orders
UNION ALL SELECT order_id, 'payment ' || status, paid_at FROM payments
UNION ALL SELECT order_id, new_status, changed_at FROM order_audit
"""


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine order, payment and audit events into one table. Spark's union keeps duplicates."""
    orders, payments, audit = read_tables(
        spark, data_dir, "sales_orders", "payments", "order_audit"
    )
    events = [
        orders.select("id", F.lit("placed"), "ordered_at"),
        payments.select("order_id", F.concat(F.lit("payment "), "status"), "paid_at"),
        audit.select("order_id", "new_status", "changed_at"),
    ]
    return union_all(df.toDF("order_id", "event", "happened_at") for df in events)


BUYERS_BY_ORDER_COUNT_SQL = """
SELECT order_count, count(*) AS buyers, sum(spend)::DECIMAL(18, 2) AS spend
FROM (
    SELECT count(*) AS order_count, sum(total) AS spend
    FROM sales_orders
    WHERE status <> 'cancelled'
    GROUP BY customer_id
)
GROUP BY order_count
"""


def buyers_by_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyers by order count. Spark SQL can reference a DataFrame without a temp view."""
    return spark.sql(
        """
        WITH live AS (SELECT * FROM {orders} WHERE status <> 'cancelled'),
        buyers AS (
            SELECT count(*) AS order_count, sum(total) AS spend FROM live GROUP BY customer_id
        )
        SELECT order_count, count(*) AS buyers, CAST(sum(spend) AS DECIMAL(18, 2)) AS spend
        FROM buyers
        GROUP BY order_count
        """,
        orders=read_table(spark, data_dir, "sales_orders"),
    )


PRODUCTS_PER_LEVEL_SQL = """
WITH RECURSIVE reached AS (
    SELECT id, 1 AS level FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT child.id, level + 1 FROM reached JOIN categories child ON child.parent_id = reached.id
)
SELECT level, count(*) AS product_count
FROM products JOIN reached ON reached.id = category_id
GROUP BY level
"""


def products_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per category level, with roots as the anchor and children as the recursive step."""
    products, categories = read_tables(spark, data_dir, "products", "categories")

    def get_children(parents: DataFrame) -> DataFrame:
        return categories.join(parents.toDF("parent_id"), "parent_id")

    roots = categories.filter(F.isnull("parent_id")).select("id")
    product_counts = products.groupBy(F.col("category_id").alias("id")).count()
    return (
        fixpoint(roots, get_children, keep_repeats=True)
        .join(product_counts, "id")
        .groupBy((F.col("depth") + 1).alias("level"))
        .agg(F.sum("count").alias("product_count"))
    )


PICK_LIST_SQL = """
SELECT id AS line_id, product_id, unnest(generate_series(1, quantity))::INTEGER AS unit_no
FROM order_lines
"""


def pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit sold. Drops quantities below 1, as ``sequence(1, 0)`` counts down."""
    lines = read_table(spark, data_dir, "order_lines").filter(F.col("quantity") >= 1)
    unit_no = F.explode(F.sequence(F.lit(1), "quantity"))
    return lines.select(
        F.col("id").alias("line_id"), "product_id", unit_no.alias("unit_no")
    )


VACANT_ORDER_IDS_SQL = """
SELECT unnest(generate_series(1, count(*))) AS id FROM sales_orders
EXCEPT
SELECT id FROM sales_orders
"""


def vacant_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unused IDs from 1 to the order count. The result is empty if the IDs have no gaps."""
    orders = read_table(spark, data_dir, "sales_orders")
    return generate_id_range(spark, 1, orders.count()).join(orders, "id", "left_anti")
