"""Apply the order update and stock movement feeds to the stored dataset, row by row.

Every status change is logged, and every recorded movement updates the product's stock.
"""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.terms import stock_change
from tillbook.operators.balances import compute_bounded_balances
from tillbook.operators.ledger import MAX_STOCK
from tillbook.operators.lookup import join_lookup
from tillbook.operators.mutation import id_high_water_mark
from tillbook.operators.ordered import number_rows
from tillbook.plans.orders import (
    collapse_order_updates,
    get_status_transitions,
    apply_order_changes,
)
from tillbook.plans.outcomes import (
    OUT_OF_STOCK,
    is_applied,
    validate_feed_rows,
    get_feed_outcomes,
    record,
    get_pending_rows,
)
from tillbook.plans.stock import record_validated_movements, validate_movements
from tillbook.schema import MOVEMENT_FEED, ORDER_UPDATES
from tillbook.session import run_concurrently
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.scratch import materialize

ROW_BY_ROW_JOB = "apply_shop_feeds"


def apply_shop_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply both feeds in ``seq`` order, and return every row's outcome with the final values.

    The outcome is ``domain`` for an unknown status or kind, ``invalid`` for any other violation,
    ``stock`` if stock would go out of range, and ``applied`` otherwise. ``log_id`` identifies the
    resulting audit or ledger row. Rows already processed by another job keep their outcome.
    """
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    apply_feeds(draft)
    return feed_outcomes(draft.publish())


def apply_feeds(draft: Draft) -> None:
    """Apply the pending rows of both feeds to the draft."""
    steps = [
        partial(handler, draft, get_pending_rows(draft, feed))
        for feed, handler in FEED_HANDLERS.items()
    ]
    run_concurrently(draft.spark, call, steps)


def feed_outcomes(shop: Dataset) -> DataFrame:
    """Return the recorded outcomes, with current order or product values for applied rows."""
    orders = shop["sales_orders"].selectExpr(
        "id AS changed_id", "status AS final_status", "total AS final_total"
    )
    products = shop["products"].selectExpr("id AS changed_id", "stock AS final_stock")
    changed_id = F.when(is_applied(), F.col("subject_id")).alias("changed_id")
    columns = ["feed", "seq", "outcome", "log_id", changed_id]
    update_report, movement_report = (
        join_lookup(
            get_feed_outcomes(shop, feed).select(*columns),
            target,
            "changed_id",
            "seq",
            "left",
        )
        for feed, target in ((ORDER_UPDATES, orders), (MOVEMENT_FEED, products))
    )
    return update_report.unionByName(movement_report, allowMissingColumns=True).drop(
        "changed_id"
    )


def apply_updates(draft: Draft, updates: DataFrame) -> None:
    """Validate and apply order updates in sequence. The rows must be distinct and pending."""
    validated = validate_feed_rows(draft, ORDER_UPDATES, updates, current="status")
    applied = validated.filter(is_applied())
    transitions = get_status_transitions(applied)
    last_id = id_high_water_mark(draft, "order_audit")
    audit_rows = materialize(
        number_rows(transitions, ["seq"], after=last_id, computed_from=validated)
    )
    apply_order_changes(draft, collapse_order_updates(applied))
    draft.append("order_audit", audit_rows)
    record(
        draft,
        ORDER_UPDATES,
        validated.join(audit_rows.select("seq", "id"), "seq", "left"),
        ROW_BY_ROW_JOB,
    )


def apply_movements(draft: Draft, movements: DataFrame) -> None:
    """Validate and record stock movements in sequence. The rows must be distinct and pending."""
    validated = validate_movements(draft, movements)
    valid = validated.filter(is_applied()).select(
        "product_id", "seq", stock_change(), "opening_stock"
    )
    balances = compute_bounded_balances(
        valid.toDF("account", "seq", "change", "opening"), ceiling=MAX_STOCK
    )
    out_of_range = balances.filter(~F.col("accepted")).select(
        "seq", F.lit(OUT_OF_STOCK).alias("refusal")
    )
    outcome = F.coalesce("refusal", "outcome")
    validated = materialize(
        validated.join(out_of_range, "seq", "left").withColumn("outcome", outcome)
    )

    applied = record_validated_movements(draft, validated.filter(is_applied()))
    rejected = validated.filter(~is_applied())
    record(
        draft,
        MOVEMENT_FEED,
        applied.unionByName(rejected, allowMissingColumns=True),
        ROW_BY_ROW_JOB,
    )


FEED_HANDLERS = {ORDER_UPDATES: apply_updates, MOVEMENT_FEED: apply_movements}
