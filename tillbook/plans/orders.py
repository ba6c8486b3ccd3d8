"""Order maintenance jobs: recompute totals, merge updates, audit statuses and renumber ids."""

from datetime import UTC, datetime
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import from_cents
from tillbook.functions.rules import cast_to_domain
from tillbook.operators.constraints import raise_or_warn
from tillbook.operators.mutation import id_high_water_mark
from tillbook.operators.ordered import Lag, number_rows, ordered_groups
from tillbook.operators.skew import salted_join, repartition_parent
from tillbook.plans.outcomes import (
    is_applied,
    validate_feed_rows,
    get_feed_outcomes,
    record,
    get_pending_rows,
)
from tillbook.reports.sales import orders_with_join_key, aggregate_lines_by_order
from tillbook.schema import MONEY, ORDER_STATUSES, ORDER_UPDATES
from tillbook.session import run_concurrently
from tillbook.sources.dataset import Dataset, Draft, read_tables
from tillbook.sources.partitions import prune_partitions, rewrite_partitions
from tillbook.sources.scratch import materialize, materialize_with_count

# Default audit timestamp for bulk updates, fixed so that reruns are deterministic.
DEFAULT_RUN_TIME = datetime(2025, 2, 1, tzinfo=UTC)

BULK_MERGE_JOB = "merge_order_updates"
TOTAL_OVERFLOW_TABLE = "unfit_totals"


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Set ``total`` to each order's line sum (0 if none), with the stored value as ``old_total``."""
    line_sums = aggregate_lines_by_order(lines).select(
        F.col("order_id").alias("id"), "cents"
    )
    total_columns = {
        "old_total": F.col("total"),
        "total": from_cents(F.zeroifnull("cents")),
    }
    joined = repartition_parent(orders, "id", lines).join(line_sums, "id", "left")
    return joined.withColumns(total_columns).drop("cents")


def store_line_totals(
    draft: Draft, refuse_negative: bool = False
) -> tuple[bool, DataFrame]:
    """Set the draft's order totals to their line sums, unless any overflows the column type.

    Overflowing orders are written to ``unfit_totals``. With ``refuse_negative``, negative totals are
    rejected the same way. Returns whether the totals were stored, and the ``id`` and ``new_total``
    of every order whose stored total differed.
    """
    totals = with_line_totals(draft["sales_orders"], draft["order_lines"]).selectExpr(
        "id", "total AS new_total", "total IS DISTINCT FROM old_total AS is_stale"
    )
    is_invalid = F.col("new_total").try_cast(MONEY).isNull()
    if refuse_negative:
        is_invalid |= F.col("new_total") < 0
    flagged, invalid_count = materialize_with_count(
        totals.filter(F.col("is_stale") | is_invalid), is_invalid
    )
    changes = flagged.filter("is_stale").drop("is_stale")
    invalid_totals = orders_with_join_key(flagged).filter(is_invalid).drop("is_stale")
    if invalid_count:
        draft.replace(TOTAL_OVERFLOW_TABLE, invalid_totals)
        return False, changes
    draft.clear(TOTAL_OVERFLOW_TABLE, invalid_totals.schema)
    apply_order_changes(draft, changes)
    return True, changes


def recompute_order_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Set every order's total to the sum of its lines, and return the old and the new totals.

    Nothing is published if a new total is negative or too large to store.
    """
    shop = Dataset.open(spark, data_dir)
    draft = shop.draft(output_dir)
    stored, changes = store_line_totals(draft, refuse_negative=True)
    if stored:
        draft.publish()
    else:
        raise_or_warn(
            f"totals not published: see {draft.location(TOTAL_OVERFLOW_TABLE)}", strict
        )
    return orders_with_join_key(
        shop["sales_orders"].join(changes, "id", "left")
    ).select(
        "order_id",
        F.col("total").alias("old_total"),
        F.coalesce("new_total", "total").alias("new_total"),
        F.isnotnull("new_total").alias("changed"),
    )


def collapse_order_updates(updates: DataFrame) -> DataFrame:
    """Collapse distinct, valid updates into one row per order: ``id, new_status, new_total``.

    Each column takes its last non-null value by ``seq``; a null in an update means no change.
    """

    def last_non_null(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("seq")))

    by_order = updates.groupBy(F.col("order_id").alias("id"))
    return by_order.agg(
        *(last_non_null(name).alias(f"new_{name}") for name in ("status", "total"))
    )


def apply_order_changes(draft: Draft, changes: DataFrame) -> None:
    """Apply each non-null ``new_<column>`` in ``changes`` to the orders, without audit logging."""

    def with_changes(orders: DataFrame) -> DataFrame:
        changed_columns = [
            name for name in orders.columns if f"new_{name}" in changes.columns
        ]
        assignments = {
            name: F.coalesce(f"new_{name}", name) for name in changed_columns
        }
        return (
            orders.join(changes, "id", "left")
            .withColumns(assignments)
            .select(*orders.columns)
        )

    rewrite_partitions(draft, "sales_orders", changes, with_changes)


def get_status_transitions(updates: DataFrame) -> DataFrame:
    """Return the updates that change an order's status.

    ``updates`` must be materialized, valid, and include each order's ``current`` status.
    """
    return (
        ordered_groups(updates.filter(F.isnotnull("status")), "order_id", ["seq"])
        .add(previous=Lag("status"))
        .rows.withColumn("old_status", F.coalesce("previous", "current"))
        .filter(~F.col("old_status").eqNullSafe(F.col("status")))
        .select(
            "seq",
            "order_id",
            "old_status",
            F.col("status").alias("new_status"),
            "changed_at",
        )
    )


def update_orders(draft: Draft, changes: DataFrame, now: datetime) -> DataFrame:
    """Apply ``changes``, log every status change, and return the new audit rows.

    ``changes`` has one row per ``id``, with a ``new_status`` and any other ``new_<column>``. A null
    keeps the existing value, and a status outside the domain raises an error.
    """
    orders = prune_partitions(draft, "sales_orders", changes)
    changes = changes.withColumn(
        "new_status", cast_to_domain(F.col("new_status"), ORDER_STATUSES)
    )

    def write_audit_log() -> DataFrame:
        transitions = (
            changes.filter(F.isnotnull("new_status"))
            .join(orders.select("id", F.col("status").alias("old_status")), "id")
            .filter(~F.col("old_status").eqNullSafe(F.col("new_status")))
            .withColumn("changed_at", F.lit(now))
        )
        last_id = id_high_water_mark(draft, "order_audit")
        audit_rows = number_rows(
            orders_with_join_key(transitions), ["order_id"], "id", last_id, changes
        )
        return draft.append("order_audit", audit_rows)

    return run_concurrently(
        draft.spark,
        call,
        [write_audit_log, lambda: apply_order_changes(draft, changes)],
    )[0]


def merge_updates(draft: Draft, now: datetime) -> DataFrame:
    """Validate pending updates, apply the valid ones in bulk, and return the new audit rows."""
    validated = validate_feed_rows(
        draft, ORDER_UPDATES, get_pending_rows(draft, ORDER_UPDATES)
    )
    steps = [
        lambda: update_orders(
            draft,
            materialize(collapse_order_updates(validated.filter(is_applied()))),
            now,
        ),
        lambda: record(draft, ORDER_UPDATES, validated, BULK_MERGE_JOB),
    ]
    return run_concurrently(draft.spark, call, steps)[0]


def merge_order_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge the update feed into the orders and return them. Invalid updates are quarantined.

    Each order with a net status change is logged in ``order_audit``, in the same dataset version.
    """
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    merge_updates(draft, now)
    shop = draft.publish()
    counts = (
        get_feed_outcomes(shop, ORDER_UPDATES)
        .filter(is_applied())
        .groupBy("subject_id")
        .count()
    )
    merged = shop["sales_orders"].join(
        counts.toDF("id", "updates_applied"), "id", "left"
    )
    return orders_with_join_key(merged).fillna(0, "updates_applied")


def audit_status_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply the feed as one bulk update, log net status changes, and return the new audit rows.

    An update is merged only once, so a rerun neither logs it again nor reverts a later change.
    """
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    audit_rows = merge_updates(draft, now)
    draft.publish()
    return audit_rows.drop("id")


def renumbered_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Map old ids to new ids from 1, numbering orders chronologically and lines by their order."""
    renumbered = number_rows(
        orders.select("id", "ordered_at"), ["ordered_at", "id"], "new_id"
    )
    order_ids = renumbered.select("id", "new_id").toDF("old_order_id", "new_order_id")
    line_ids = lines.select("id", "order_id").toDF("old_line_id", "old_order_id")
    return number_rows(
        salted_join(line_ids, order_ids, "old_order_id", "old_line_id"),
        ["new_order_id", "old_line_id"],
        "new_line_id",
        computed_from=lines,
    ).select("old_line_id", "new_line_id", "old_order_id", "new_order_id")


def run_renumbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from current order and line ids to consecutive ids starting at 1."""
    return renumbered_lines(
        *read_tables(spark, data_dir, "sales_orders", "order_lines")
    )
