"""Order status and payment reports."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import to_micros, micros_between, utc_day
from tillbook.functions.money import AMOUNT, amount_sum, from_cents, ratio, to_cents
from tillbook.operators.ordered import Lead, RowNumber, RunningSum, ordered_groups
from tillbook.reports.sales import orders_with_join_key
from tillbook.schema import MONEY, SETTLED_STATUSES
from tillbook.sources.dataset import read_table, read_tables

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def order_status_intervals(orders: DataFrame, audit: DataFrame) -> DataFrame:
    """Return each order's status history as validity intervals. Step 0 starts at placement."""
    before_first_change = ~F.col("logged") & F.col("valid_to").isNotNull()
    status = F.when(before_first_change, F.col("status_left")).otherwise(
        F.col("status")
    )
    return _build_status_intervals(orders, audit).select(
        "order_id",
        (F.col("event_no") - 1).cast("int").alias("step"),
        status.alias("status"),
        "valid_from",
        "valid_to",
        micros_between("valid_to", "valid_from").alias("duration_us"),
    )


def run_order_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's status history and the time spent in each status."""
    return order_status_intervals(
        *read_tables(spark, data_dir, "sales_orders", "order_audit")
    )


def status_transition_times(orders: DataFrame, audit: DataFrame) -> DataFrame:
    """Count each logged transition, with mean and max hours since the order's previous event."""
    micros_per_hour = F.lit(Decimal(to_micros(timedelta(hours=1))))
    duration_us = micros_between("valid_to", "valid_from")
    return (
        _build_status_intervals(orders, audit)
        .filter(F.col("valid_to").isNotNull())
        .groupBy("status_left", "status_entered")
        .agg(
            F.count("*").alias("transitions"),
            ratio(
                F.sum(duration_us.cast("decimal(20,0)")), F.count("*") * micros_per_hour
            ).alias("mean_hours"),
            ratio(F.max(duration_us), micros_per_hour).alias("longest_hours"),
        )
        .withColumnsRenamed(
            {"status_left": "old_status", "status_entered": "new_status"}
        )
    )


def run_status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment, shipping and delivery times, to identify slow steps."""
    return status_transition_times(
        *read_tables(spark, data_dir, "sales_orders", "order_audit")
    )


def _build_status_intervals(orders: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the events of each existing order, with the next event's timestamp and statuses.

    Each order is unioned with its audit log as the first event, so a single shuffle does the work
    of both a join and a window.
    """
    placement_events = orders_with_join_key(orders).select(
        "order_id",
        F.lit(False).alias("logged"),
        F.col("ordered_at").alias("valid_from"),
        "status",
    )
    change_events = audit.withColumn("logged", F.lit(True)).withColumnsRenamed(
        {"changed_at": "valid_from", "new_status": "status"}
    )
    events = placement_events.unionByName(change_events, allowMissingColumns=True)
    intervals = ordered_groups(events, "order_id", ["logged", "valid_from", "id"]).add(
        event_no=RowNumber(),
        valid_to=Lead("valid_from"),
        status_left=Lead("old_status"),
        status_entered=Lead("status"),
        placements=RunningSum((~F.col("logged")).cast("int")),
    )
    return intervals.rows.filter(F.col("placements") > 0)


def daily_order_backlog(audit: DataFrame) -> DataFrame:
    """Count the orders in each status at the end of each day, based on the audit log.

    To avoid exploding orders by day, each change emits +1 for the new status and -1 for the
    previous one, and the counts are running sums of these deltas. Both windows process at most
    one row per day in each partition.
    """
    order_window = Window.partitionBy("order_id").orderBy("day")
    entry_delta = F.struct(F.col("status"), F.lit(1).alias("change"))
    exit_delta = F.struct(
        F.col("status_before").alias("status"), F.lit(-1).alias("change")
    )
    daily_changes = (
        audit.groupBy("order_id", utc_day("changed_at").alias("day"))
        .agg(F.max_by("new_status", F.struct("changed_at", "id")).alias("status"))
        .withColumn("status_before", F.lag("status").over(order_window))
        .select("day", F.inline(F.array(entry_delta, exit_delta)))
        .filter(F.col("status").isNotNull())
        .groupBy("status", "day")
        .agg(F.sum("change").alias("change"))
    )
    status_window = Window.partitionBy("status").orderBy("day")
    last_day = audit.agg(utc_day(F.max("changed_at"))).scalar()
    return (
        daily_changes.withColumn("order_count", F.sum("change").over(status_window))
        .withColumn("next_change", F.lead("day").over(status_window))
        .withColumn("holds_until", F.coalesce(F.date_sub("next_change", 1), last_day))
        .filter(F.col("order_count") > 0)
        .select(
            F.explode(F.sequence("day", "holds_until")).alias("day"),
            "status",
            "order_count",
        )
    )


def run_daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order counts by status, to identify bottlenecks."""
    return daily_order_backlog(read_table(spark, data_dir, "order_audit"))


def order_payment_balance(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile orders with payment attempts to find missing, partial and duplicate payments.

    Refunded payments are already excluded from ``collected``, so they are not subtracted again.
    """
    status = F.col("status")
    payment_summary = payments.groupBy("order_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(status == "failed").alias("failed_attempts"),
        F.count_if(status == "succeeded").alias("successes"),
        amount_sum("amount", where=status == "succeeded").alias("collected"),
        amount_sum("amount", where=status == "refunded").alias("refunded"),
        F.max_by("method", F.struct("paid_at", "id")).alias("last_method"),
    )
    return (
        orders_with_join_key(orders)
        .join(payment_summary, "order_id", "left")
        .fillna(
            0, ["attempts", "failed_attempts", "successes", "collected", "refunded"]
        )
        .select(
            "order_id",
            "attempts",
            "failed_attempts",
            "collected",
            "refunded",
            (F.col("total") - F.col("collected")).cast(AMOUNT).alias("balance"),
            "last_method",
            (status.isin(*SETTLED_STATUSES) & (F.col("successes") == 0)).alias(
                "missing_payment"
            ),
        )
    )


def run_order_payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outstanding or overpaid balance of each order."""
    return order_payment_balance(
        *read_tables(spark, data_dir, "sales_orders", "payments")
    )


def approx_order_total_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of stored order totals by status, using a mergeable sketch."""
    fractions = [percentile / 100 for percentile in range(1, 100)]
    quantiles = F.percentile_approx(
        to_cents(F.col("total")), fractions, _QUANTILE_ACCURACY
    )
    return (
        orders.groupBy("status")
        .agg(F.count("*").alias("order_count"), quantiles.alias("quantiles"))
        .select(
            "status", "order_count", F.posexplode("quantiles").alias("index", "cents")
        )
        .select(
            "status",
            (F.col("index") + 1).alias("percentile"),
            "order_count",
            from_cents(F.col("cents")).cast(MONEY).alias("total_estimate"),
        )
    )


def run_approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate distribution of order totals by status."""
    return approx_order_total_quantiles(read_table(spark, data_dir, "sales_orders"))
