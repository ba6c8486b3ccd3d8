"""Streaming jobs for the feed of requested stock movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.calendar import utc_day
from tillbook.functions.rules import violates_any_rule
from tillbook.functions.terms import is_inbound, stock_change, sum_quantity_where
from tillbook.plans.outcomes import APPLIED, OUT_OF_STOCK, is_applied
from tillbook.schema import MOVEMENT_FEED
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.partitions import Ranges, upsert_rows
from tillbook.sources.scratch import materialize, materialize_with_count
from tillbook.streaming.balances import GUARDED_BALANCE_FOLD
from tillbook.streaming.keyed import (
    read_current_values,
    fold_by_key,
    with_batch_outcome,
)
from tillbook.streaming.runner import TriggerConfig, StreamJob

DECISIONS_TABLE = "stock_decisions"
DAILY_FLOW_TABLE = "daily_stock_flow"

# A batch touches most products but few days, so partition the table by eight-day ranges.
_FLOW_PARTITIONS = Ranges("day", bits=3)


def get_current_stock(products: DataFrame, output: Dataset) -> DataFrame:
    """Return stock per product from ``stream_stock_levels`` state, falling back to stored stock."""
    stored_stock = products.selectExpr("id AS product_id", "bigint(stock) AS stock")
    if (balances := read_current_values(output)) is None:
        return stored_stock
    joined_df = stored_stock.join(
        balances.toDF("product_id", "balance"), "product_id", "full"
    )
    return joined_df.selectExpr("product_id", "coalesce(balance, stock) AS stock")


def stream_stock_levels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update stock levels as movements arrive and return whether each movement was accepted.

    A product's balance is initialized from its stored stock when the stream first reads it, then
    tracked in the state store, where ``get_current_stock`` reads it. A withdrawal that exceeds the
    stock is rejected without changing the balance or blocking later rows. Invalid rows are rejected
    with a null balance. Rows are processed in ``seq`` order within each batch, so a late row is
    checked against the stock at the time it arrives. A row that a batch job processed before its
    product was seeded keeps that outcome and isn't applied again.
    """
    job = StreamJob("stock_levels", spark, data_dir, output_dir, pace)

    def build_decisions() -> DataFrame:
        products = job.read("products", paced=False).filter(F.isnotnull("stock"))
        seeds = products.selectExpr("id AS key", "bigint(stock) AS value")
        is_valid = F.col("is_known") & F.col("outcome").isin(APPLIED, OUT_OF_STOCK)
        return fold_by_key(
            _build_stock_events(job), seeds, GUARDED_BALANCE_FOLD, pace.chunk_bits
        ).select(
            "seq",
            F.when(F.col("has_product"), F.col("key")).alias("product_id"),
            (is_valid & is_applied() & F.expr("after = before + value")).alias(
                "accepted"
            ),
            F.when(is_valid, F.col("after")).alias("stock_after"),
        )

    job.start_output(
        {
            DECISIONS_TABLE: "seq long, product_id long, accepted boolean, stock_after long"
        }
    )
    return job.run(
        build_decisions,
        lambda batch_df, output: output.append(DECISIONS_TABLE, batch_df),
    )[DECISIONS_TABLE]


def stream_daily_stock_flow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally aggregate and return requested movements and units per product and UTC day.

    Handles out-of-order, duplicate and arbitrarily late rows.
    """
    job = StreamJob("daily_stock_flow", spark, data_dir, output_dir, pace)

    def build_daily_flow() -> DataFrame:
        return (
            job.read("movement_feed")
            .filter(~violates_any_rule(MOVEMENT_FEED))
            .select(
                "seq",
                "product_id",
                utc_day("moved_at").alias("day"),
                "kind",
                "quantity",
            )
            .dropDuplicates(["seq"])
            .groupBy("product_id", "day")
            .agg(
                F.count_if(is_inbound()).alias("movements_in"),
                F.count_if(~is_inbound()).alias("movements_out"),
                sum_quantity_where(is_inbound()).alias("units_in"),
                sum_quantity_where(~is_inbound()).alias("units_out"),
            )
        )

    def apply_batch(batch_df: DataFrame, output: Draft) -> None:
        keys = ["product_id", "day"]
        upsert_rows(
            output, DAILY_FLOW_TABLE, materialize(batch_df), keys, _FLOW_PARTITIONS
        )

    job.start_output({DAILY_FLOW_TABLE: build_daily_flow().schema.toDDL()})
    return job.run(build_daily_flow, apply_batch, "update")[DAILY_FLOW_TABLE]


def _build_stock_events(job: StreamJob) -> DataFrame:
    """Convert feed rows to events, with a zero change for invalid or already processed rows."""
    movements = with_batch_outcome(job, MOVEMENT_FEED).filter(F.isnotnull("seq"))
    movements = movements.withColumn("key", F.coalesce("product_id", "seq"))
    known_outcome = F.coalesce(
        "outcome", F.when(violates_any_rule(MOVEMENT_FEED), "invalid")
    )
    return _with_negative_stock_flag(job, movements).select(
        "key",
        "seq",
        F.when(known_outcome.isNull(), stock_change()).otherwise(0).alias("value"),
        F.lit(0).cast("long").alias("certain"),
        F.lit(1).cast("long").alias("pack"),
        F.isnull("debt").alias("mergeable"),
        F.isnotnull("product_id").alias("has_product"),
        F.coalesce(known_outcome, F.lit(APPLIED)).alias("outcome"),
    )


def _with_negative_stock_flag(job: StreamJob, movements: DataFrame) -> DataFrame:
    """Flag products with negative stock, which reject all withdrawals and so can't be compacted."""
    if job.shop.exists("products"):
        negative_stock = get_current_stock(job.shop["products"], job.output()).filter(
            F.col("stock") < 0
        )
        negative_balances, count = materialize_with_count(
            negative_stock.toDF("key", "debt")
        )
        if count:
            return movements.join(negative_balances, "key", "left")
    return movements.withColumn("debt", F.lit(None))
