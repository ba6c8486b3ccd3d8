"""Apply a day's changes as a sequence of jobs, processing each feed row exactly once."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.lookup import join_lookup
from tillbook.operators.mutation import id_high_water_mark
from tillbook.plans import feeds, orders, stock
from tillbook.plans.outcomes import get_feed_outcomes, get_pending_rows
from tillbook.plans.stages import run_stages
from tillbook.schema import MOVEMENT_FEED, ORDER_UPDATES, Table
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.scratch import materialize, resolve_output_folder

_LOG_TABLE_BY_FEED = {ORDER_UPDATES: "order_audit", MOVEMENT_FEED: "stock_movements"}
_STAGE_BY_JOB = {
    stock.DELIVERIES: 1,
    orders.BULK_MERGE_JOB: 2,
    feeds.ROW_BY_ROW_JOB: 4,
    stock.STATEMENT: 5,
}


def apply_changes_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = orders.DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the feed jobs sequentially on one dataset and return the outcome of every feed row.

    The stages are: (1) record deliveries, (2) merge order updates, (3) mark all shipped orders as
    delivered, (4) apply the remaining feed rows one by one, and (5) rerun the bulk jobs on both
    feeds, which finds no pending rows. An interrupted run resumes at its first incomplete stage.

    Each row has its ``outcome`` and the stage that processed it (``decided_in``). If its order or
    product exists, it also has the final status or stock, and the run's ``rows_logged`` for it.
    """
    source = Dataset.open(spark, data_dir)
    output = Dataset.open(spark, resolve_output_folder(spark, output_dir))
    input_tables = [feed.name for feed in _LOG_TABLE_BY_FEED]
    if source.root != output.root:
        input_tables += ["sales_orders", "products", *_LOG_TABLE_BY_FEED.values()]
    merge = partial(orders.merge_updates, now=now)
    stages = [
        _checkpoint_logs_and_book_deliveries,
        merge,
        partial(_mark_shipped_as_delivered, now=now),
        feeds.apply_feeds,
    ]
    stages += [_book_pending_movements, stock.book_deliveries, merge]
    run_id = f"changes to {source.root} {source.fingerprint(input_tables)}"
    shop = run_stages(run_id, source, output, stages)

    update_report = _build_feed_report(shop, ORDER_UPDATES, "status AS final_status")
    movement_report = _build_feed_report(shop, MOVEMENT_FEED, "stock AS final_stock")
    stage = F.coalesce(
        *(F.when(F.col("decided_by") == job, n) for job, n in _STAGE_BY_JOB.items())
    )
    report = update_report.unionByName(movement_report, allowMissingColumns=True)
    return report.withColumn("decided_in", stage).select(
        "feed",
        "seq",
        "decided_in",
        "outcome",
        "final_status",
        "final_stock",
        "rows_logged",
    )


def _checkpoint_logs_and_book_deliveries(draft: Draft) -> None:
    draft.notes["logs_before_run"] = {
        log: id_high_water_mark(draft, log) for log in _LOG_TABLE_BY_FEED.values()
    }
    stock.book_deliveries(draft)


def _mark_shipped_as_delivered(draft: Draft, now: datetime) -> None:
    shipped = draft["sales_orders"].filter(F.col("status") == "shipped")
    orders.update_orders(
        draft, shipped.selectExpr("id", "'delivered' AS new_status"), now
    )


def _book_pending_movements(draft: Draft) -> None:
    stock.record_movements(draft, get_pending_rows(draft, MOVEMENT_FEED))


def _build_feed_report(shop: Dataset, feed: Table, final_value_expr: str) -> DataFrame:
    [fk], log_table = feed.foreign_keys, _LOG_TABLE_BY_FEED[feed]
    new_log_rows = shop[log_table].filter(
        F.col("id") > shop.notes["logs_before_run"][log_table]
    )
    subjects = (
        shop[fk.references]
        .join(new_log_rows.groupBy(F.col(fk.name).alias("id")).count(), "id", "left")
        .selectExpr(
            "id AS subject_id", final_value_expr, "zeroifnull(count) AS rows_logged"
        )
    )
    return join_lookup(
        get_feed_outcomes(shop, feed),
        materialize(subjects),
        "subject_id",
        "seq",
        "left",
    )
