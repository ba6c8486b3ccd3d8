"""Streaming jobs for order status changes, order totals, revenue and payment matching."""

from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import to_micros, micros_between, utc_month
from tillbook.functions.money import AMOUNT, amount_sum, from_cents
from tillbook.functions.rules import violates_any_rule
from tillbook.functions.terms import line_cents, not_cancelled
from tillbook.operators.groups import union_all
from tillbook.operators.ordered import find_hot_keys
from tillbook.reports.revenue import cumulative_revenue
from tillbook.reports.sales import orders_with_join_key
from tillbook.schema import MONEY, ORDER_UPDATES, PAYMENTS
from tillbook.session import get_shuffle_partitions
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.literal import create_literal_df
from tillbook.sources.partitions import lookup_rows, upsert_rows
from tillbook.sources.scratch import materialize
from tillbook.streaming.keyed import Fold, fold_by_key, with_batch_outcome
from tillbook.streaming.runner import TriggerConfig, StreamJob, read_state

TRANSITIONS_TABLE = "status_transitions"
ORDER_TOTALS_TABLE = "order_totals"
MONTHLY_REVENUE_TABLE = "monthly_revenue"
PAYMENT_MATCHES_TABLE = "payment_matches"

_ORDER_TOTALS_SCHEMA = f"order_id long, line_count long, total {AMOUNT.simpleString()}"
_TOTALS_SOURCE_TABLES = ("sales_orders", "order_lines")

# Sentinel for an update that doesn't set a status. The empty string is never a valid status.
_STATUS_UNCHANGED = ""


def stream_status_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Log each update that changes an order's status and return the audit log.

    An order's status is initialized from its stored value when the stream first reads it, then
    tracked in the state store. Invalid updates are skipped. Updates are applied in ``seq`` order
    within each batch, so a late update is applied in the batch in which it arrives.
    """
    job = StreamJob("status_audit", spark, data_dir, output_dir, pace)

    def build_transitions() -> DataFrame:
        should_apply = ~violates_any_rule(ORDER_UPDATES) & F.isnull("outcome")
        updates = with_batch_outcome(job, ORDER_UPDATES).select(
            F.col("order_id").alias("key"),
            "seq",
            F.when(should_apply, F.col("status")).alias("value"),
            F.unix_micros("changed_at").alias("at"),
        )
        updates = updates.dropna(subset=["key", "seq", "at"]).fillna(
            _STATUS_UNCHANGED, "value"
        )
        orders = job.read("sales_orders", paced=False).selectExpr(
            "id AS key", "status AS value"
        )
        status_fold = Fold(
            _next_status,
            _get_latest_updates,
            lambda status, row: _next_status(status, row.value),
        )
        return (
            fold_by_key(updates, orders, status_fold, pace.chunk_bits)
            .where("is_known AND NOT before <=> after")
            .select("seq", "key", "before", "after", F.timestamp_micros("at"))
            .toDF("seq", "order_id", "old_status", "new_status", "changed_at")
        )

    log_schema = "seq long, order_id long, old_status string, new_status string, changed_at timestamp"
    job.start_output({TRANSITIONS_TABLE: log_schema})
    return job.run(
        build_transitions,
        lambda batch_df, output: output.append(TRANSITIONS_TABLE, batch_df),
    )[TRANSITIONS_TABLE]


def stream_order_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update and return each order's line count and total.

    Lines that arrive before their order are counted and appear in the output once it arrives.
    """
    job = StreamJob("order_totals", spark, data_dir, output_dir, pace)

    def apply_batch(batch_df: DataFrame, output: Draft) -> None:
        upsert_rows(output, ORDER_TOTALS_TABLE, materialize(batch_df), ["order_id"])

    job.start_output({ORDER_TOTALS_TABLE: _ORDER_TOTALS_SCHEMA})
    return job.run(
        lambda: _compute_running_totals(job),
        apply_batch,
        "update",
        _TOTALS_SOURCE_TABLES,
    )[ORDER_TOTALS_TABLE]


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update and return the monthly revenue report.

    Each batch applies the deltas in its order totals and recomputes cumulative revenue, so a late
    line for an earlier month also corrects all later months.
    """
    job = StreamJob("monthly_revenue", spark, data_dir, output_dir, pace)

    def build_order_totals() -> DataFrame:
        return _compute_running_totals(
            job, month=F.when(not_cancelled(), utc_month("ordered_at"))
        )

    def apply_batch(batch_df: DataFrame, output: Draft) -> None:
        new_totals = materialize(batch_df.where("month IS NOT NULL AND line_count > 0"))
        previous_totals = lookup_rows(
            output, ORDER_TOTALS_TABLE, new_totals, ["order_id"]
        )
        revenue_dfs = [
            output[MONTHLY_REVENUE_TABLE].select("month", "line_count", "revenue"),
            new_totals.selectExpr("month", "line_count", "total AS revenue"),
            previous_totals.selectExpr(
                "month", "-line_count AS line_count", "-total AS revenue"
            ),
        ]
        monthly_totals = (
            union_all(revenue_dfs)
            .groupBy("month")
            .agg(
                F.sum("line_count").alias("line_count"),
                amount_sum("revenue").alias("revenue"),
            )
        )
        output.replace(
            MONTHLY_REVENUE_TABLE,
            monthly_totals.withColumn("cumulative_revenue", cumulative_revenue()),
        )
        upsert_rows(output, ORDER_TOTALS_TABLE, new_totals, ["order_id"])

    amount_type = AMOUNT.simpleString()
    report_schema = f"month date, line_count long, revenue {amount_type}, cumulative_revenue {amount_type}"
    job.start_output(
        {
            ORDER_TOTALS_TABLE: f"{_ORDER_TOTALS_SCHEMA}, month date",
            MONTHLY_REVENUE_TABLE: report_schema,
        }
    )
    return job.run(build_order_totals, apply_batch, "update", _TOTALS_SOURCE_TABLES)[
        MONTHLY_REVENUE_TABLE
    ].orderBy("month")


def filter_timely_payments(joined_df: DataFrame, within: timedelta) -> DataFrame:
    """Filter joined payment and order rows to payments made at most ``within`` after the order."""
    return (
        joined_df.withColumn("delay_us", micros_between("paid_at", "ordered_at"))
        .where(F.col("delay_us").between(0, to_micros(within)))
        .select("payment_id", "order_id", "customer_id", "amount", "delay_us")
    )


def stream_payment_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    within: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Match successful payments to their orders as either arrives, and return the matches.

    This is a stream-stream join, so a payment stays in state however late its order arrives.
    To reduce skew, orders with a large share of the payments when the stream starts are salted.
    """
    job = StreamJob("payment_matching", spark, data_dir, output_dir, pace)

    def build_matches() -> DataFrame:
        num_salts = job.fixed("salts", lambda: get_shuffle_partitions(spark))
        is_hot_key = F.col("order_id").isin(
            job.fixed("hot", lambda: _find_hot_order_ids(job.shop, 2 * num_salts))
        )
        salts_per_key = F.when(is_hot_key, num_salts).otherwise(1).cast("long")
        payments = _get_successful_payments(job.read("payments"))
        payments = payments.withColumn(
            "salt", F.pmod(F.xxhash64("payment_id"), salts_per_key)
        )
        orders = orders_with_join_key(job.read("sales_orders")).drop("status", "total")
        orders = orders.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
        )
        return filter_timely_payments(
            payments.join(orders, ["order_id", "salt"]), within
        )

    def apply_batch(batch_df: DataFrame, output: Draft) -> None:
        output.append(PAYMENT_MATCHES_TABLE, batch_df)

    id_columns_ddl = "payment_id long, order_id long, customer_id long"
    job.start_output(
        {
            PAYMENT_MATCHES_TABLE: f"{id_columns_ddl}, amount {MONEY.simpleString()}, delay_us long"
        }
    )
    return job.run(build_matches, apply_batch, mirrored=["sales_orders", "payments"])[
        PAYMENT_MATCHES_TABLE
    ]


def get_unmatched_payments(output: Dataset) -> DataFrame:
    """Return successful payments whose order ``stream_payment_matching`` hasn't read yet."""
    empty_df = _get_successful_payments(
        create_literal_df(output.spark, [], PAYMENTS.schema)
    )
    payment_state, order_state = (
        read_state(output, "symmetricHashJoin", joinSide=side)
        for side in ("left", "right")
    )
    if payment_state is None:
        return empty_df
    unmatched_df = payment_state.select("value.*").join(
        order_state.select("value.order_id"), "order_id", "left_anti"
    )
    return unmatched_df.select(*empty_df.columns)


def _next_status(status: str, requested: str) -> str:
    return status if requested == _STATUS_UNCHANGED else requested


def _get_latest_updates(updates: pd.DataFrame) -> pd.DataFrame:
    """Return the latest update for each order, preferring updates that set a status."""
    sorted_updates = updates.sort_values(
        "value", key=lambda statuses: statuses != _STATUS_UNCHANGED, kind="stable"
    )
    return sorted_updates.drop_duplicates("key", keep="last")


def _get_successful_payments(payments: DataFrame) -> DataFrame:
    successful_df = payments.where(F.col("status") == "succeeded")
    return successful_df.select(
        F.col("id").alias("payment_id"), "order_id", "amount", "paid_at"
    )


def _find_hot_order_ids(shop: Dataset, num_partitions: int) -> list[int]:
    if not shop.exists("payments"):
        return []
    return find_hot_keys(
        _get_successful_payments(shop["payments"]), "order_id", num_partitions
    )


def _compute_running_totals(job: StreamJob, **order_columns: Column) -> DataFrame:
    """Return the line count, total and ``order_columns`` for each order received so far.

    Spark partially aggregates before the shuffle, so even a huge order shuffles one row per task.
    """
    order_columns = {"is_placed": F.lit(True), **order_columns}
    orders = orders_with_join_key(job.read("sales_orders", paced=False)).withColumns(
        order_columns
    )
    lines = job.read("order_lines").withColumns(
        {"cents": line_cents(), "is_line": F.lit(True)}
    )
    return (
        orders.select("order_id", *order_columns)
        .unionByName(
            lines.select("order_id", "cents", "is_line"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            F.count("is_line").alias("line_count"),
            from_cents(F.zeroifnull(F.sum("cents"))).alias("total"),
            *(F.max(name).alias(name) for name in order_columns),
        )
        .where("is_placed")
        .drop("is_placed")
    )
