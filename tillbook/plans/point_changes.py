"""Point updates on a large shop dataset: a single stock movement or order update.

The first statement partitions products and orders by id. After that, each statement reads and
rewrites one partition, appends one log row, and publishes both as a new version. Statements use
the same validation rules and outcomes as the feeds. A rejected statement publishes nothing.
"""

from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.terms import is_inbound, stock_change
from tillbook.operators.groups import union_all
from tillbook.operators.ledger import MAX_STOCK
from tillbook.plans.orders import (
    DEFAULT_RUN_TIME,
    collapse_order_updates,
    update_orders,
)
from tillbook.plans.outcomes import (
    APPLIED,
    OUT_OF_STOCK,
    is_applied,
    validate_feed_rows,
)
from tillbook.plans.stock import record_validated_movements, validate_movements
from tillbook.plans.storage import prepare_partitioned_shop
from tillbook.schema import MOVEMENT_FEED, ORDER_UPDATES
from tillbook.sources.dataset import Dataset
from tillbook.sources.literal import create_literal_df
from tillbook.sources.partitions import prune_partitions
from tillbook.sources.scratch import scratch_scope


def book_movement(
    spark: SparkSession,
    data_dir: str,
    product_id: int | None,
    kind: str | None,
    quantity: int | None,
    reason: str | None = None,
    now: datetime | None = None,
) -> str:
    """Append one movement to the ledger, update the product's stock, and return the outcome."""
    draft = prepare_partitioned_shop(spark, data_dir, data_dir).draft(data_dir)
    request = (0, product_id, kind, quantity, reason, now or datetime.now(UTC))
    new_stock = F.col("opening_stock") + stock_change()
    is_out_of_range = is_applied() & F.when(
        is_inbound(), new_stock > MAX_STOCK
    ).otherwise(new_stock < 0)
    with scratch_scope():
        validated = validate_movements(
            draft, create_literal_df(spark, [request], MOVEMENT_FEED.schema)
        )
        [outcome] = validated.select(
            F.coalesce(F.when(is_out_of_range, OUT_OF_STOCK), "outcome")
        ).first()
        if outcome == APPLIED:
            record_validated_movements(draft, validated)
            draft.publish()
    return outcome


def update_order(
    spark: SparkSession,
    data_dir: str,
    order_id: int,
    status: str | None = None,
    total: Decimal | None = None,
    now: datetime | None = None,
) -> str:
    """Update one order's status or total, log any status change, and return the outcome."""
    draft = prepare_partitioned_shop(spark, data_dir, data_dir).draft(data_dir)
    now = now or datetime.now(UTC)
    request = create_literal_df(
        spark, [(0, order_id, status, total, now)], ORDER_UPDATES.schema
    )
    with scratch_scope():
        validated = validate_feed_rows(draft, ORDER_UPDATES, request)
        [outcome] = validated.select("outcome").first()
        if outcome == APPLIED:
            update_orders(draft, collapse_order_updates(validated), now)
            draft.publish()
    return outcome


def apply_point_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    product_id: int = 1,
    order_id: int = 1,
    now: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Exercise the stock and audit triggers with three statements and return the state after each.

    The statements receive ten units of a product, mark an order as shipped, and set that order's
    total to its current value. The last is a no-op and must not write an audit row.
    """
    root = prepare_partitioned_shop(spark, data_dir, output_dir).root

    def apply_noop_update() -> str:
        order_key = create_literal_df(spark, [(order_id,)], "id long")
        order = prune_partitions(
            Dataset.open(spark, root), "sales_orders", order_key
        ).join(order_key, "id")
        [total] = order.agg(F.max("total")).first()
        return update_order(spark, root, order_id, total=total, now=now)

    statements = [
        lambda: book_movement(spark, root, product_id, "in", 10, now=now),
        lambda: update_order(spark, root, order_id, "shipped", now=now),
        apply_noop_update,
    ]
    snapshots = []
    for statement_no, statement in enumerate(statements, start=1):
        statement_cols = [
            F.lit(statement_no).alias("statement_no"),
            F.lit(statement() == APPLIED).alias("applied"),
        ]
        snapshots.append(
            _read_stock_and_status(
                Dataset.open(spark, root), product_id, order_id
            ).select(*statement_cols, "*")
        )
    return union_all(snapshots)


def _read_stock_and_status(shop: Dataset, product_id: int, order_id: int) -> DataFrame:
    combined = shop["products"].select("id", "stock")
    for name, columns in (
        ("sales_orders", ["id", "status"]),
        ("stock_movements", ["true AS in_ledger"]),
        ("order_audit", ["true AS in_audit"]),
    ):
        combined = combined.unionByName(
            shop[name].selectExpr(*columns), allowMissingColumns=True
        )
    return combined.agg(
        F.max(F.when(F.col("id") == product_id, F.col("stock"))).alias("stock"),
        F.max(F.when(F.col("id") == order_id, F.col("status"))).alias("status"),
        F.zeroifnull(F.sum("stock")).alias("total_stock"),
        F.count_if(F.col("status") == "shipped").alias("shipped_orders"),
        F.count("in_ledger").alias("ledger_rows"),
        F.count("in_audit").alias("audit_rows"),
    )
