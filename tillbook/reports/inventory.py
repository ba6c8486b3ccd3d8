"""Stock ledger reports. Balances are replayed from zero, ignoring the stored stock level."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import to_micros, add_micros, utc_day, utc_month
from tillbook.functions.money import from_cents, ratio, to_cents
from tillbook.functions.terms import is_inbound, stock_change, sum_quantity_where
from tillbook.operators.groups import join_aggregate
from tillbook.operators.ordered import RunningSum, ordered_groups
from tillbook.reports.sales import products_with_join_key
from tillbook.sources.dataset import read_table, read_tables


def compute_ledger_balances(movements: DataFrame) -> DataFrame:
    """Compute inbound minus outbound units (``ledger_net``) per ``product_id`` with movements."""
    return movements.groupBy("product_id").agg(
        F.sum(stock_change()).alias("ledger_net")
    )


def stock_ledger_balance(movements: DataFrame) -> DataFrame:
    """Compute each product's running balance and flag the movements that turn it negative."""
    changes = movements.select(
        F.col("id").alias("movement_id"),
        "product_id",
        "moved_at",
        stock_change().alias("delta"),
    )
    balance = F.col("balance")
    return (
        ordered_groups(changes, "product_id", ["moved_at", "movement_id"])
        .add(balance=RunningSum("delta"))
        .rows.withColumn(
            "went_negative", (balance < 0) & (balance - F.col("delta") >= 0)
        )
    )


def run_stock_ledger_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report running ledger balances, to find when each product's stock went negative."""
    return stock_ledger_balance(read_table(spark, data_dir, "stock_movements"))


def month_end_stock(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly inflow, outflow, closing stock and stock value at cost for each product.

    Rows span from the product's first movement to the ledger's last month. The window runs over
    one row per product and month with movements. Months without movements are forward-filled
    after the last shuffle.
    """
    product_window = Window.partitionBy("product_id").orderBy("moved_month")
    last_month = movements.agg(utc_month(F.max("moved_at"))).scalar()
    closing_balances = (
        movements.groupBy("product_id", utc_month("moved_at").alias("moved_month"))
        .agg(
            sum_quantity_where(is_inbound()).alias("inflow"),
            sum_quantity_where(~is_inbound()).alias("outflow"),
        )
        .select(
            "*",
            F.sum(F.col("inflow") - F.col("outflow"))
            .over(product_window)
            .alias("closing_stock"),
            F.add_months(F.lead("moved_month").over(product_window), -1).alias(
                "holds_until"
            ),
        )
    )
    month_range = F.sequence("moved_month", "holds_until", F.expr("INTERVAL 1 MONTH"))
    has_movements = F.col("month") == F.col("moved_month")
    return (
        closing_balances.join(products_with_join_key(products), "product_id")
        .withColumn(
            "stock_value", from_cents(F.col("closing_stock") * to_cents(F.col("cost")))
        )
        .withColumn("holds_until", F.coalesce("holds_until", last_month))
        .withColumn("month", F.explode(month_range))
        .select(
            "product_id",
            "month",
            F.when(has_movements, F.col("inflow")).otherwise(0).alias("units_in"),
            F.when(has_movements, F.col("outflow")).otherwise(0).alias("units_out"),
            "closing_stock",
            "stock_value",
        )
    )


def run_month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-end stock levels and valuation, for the financial close."""
    return month_end_stock(*read_tables(spark, data_dir, "stock_movements", "products"))


def stock_ageing(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Return the deliveries that still have units on hand under FIFO.

    Each product's ledger balance is allocated to its most recent deliveries. Age is measured as of
    the ledger's last day, and remaining units are valued at current cost.
    """
    deliveries = movements.filter(is_inbound() & (F.col("quantity") > 0))
    newest_first = [-F.unix_micros("moved_at"), F.bitwise_not("id")]
    cumulative_deliveries = ordered_groups(deliveries, "product_id", newest_first).add(
        delivered_since=RunningSum("quantity")
    )
    on_hand = compute_ledger_balances(movements).join(
        products_with_join_key(products), "product_id"
    )
    units_consumed = F.greatest(
        F.col("delivered_since") - F.col("ledger_net"), F.lit(0)
    )
    last_day = movements.agg(utc_day(F.max("moved_at"))).scalar()
    return (
        join_aggregate(cumulative_deliveries.rows, on_hand, ["product_id"])
        .withColumn("units_left", F.col("quantity") - units_consumed)
        .filter(F.col("units_left") > 0)
        .select(
            F.col("id").alias("movement_id"),
            "product_id",
            "moved_at",
            F.date_diff(last_day, utc_day("moved_at")).alias("age_days"),
            "units_left",
            from_cents(F.col("units_left") * to_cents(F.col("cost"))).alias(
                "value_left"
            ),
        )
    )


def run_stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of stock on hand, to identify markdown candidates."""
    return stock_ageing(*read_tables(spark, data_dir, "stock_movements", "products"))


def reorder_suggestions(
    movements: DataFrame,
    products: DataFrame,
    lookback_days: int = 90,
    cover_days: int = 30,
) -> DataFrame:
    """Compute reorder quantities for active products whose stored stock won't last ``cover_days``.

    Demand is extrapolated from the last ``lookback_days`` of the ledger.
    """
    lookback_start = add_micros(
        F.max("moved_at"), -to_micros(timedelta(days=lookback_days))
    )
    demand = (
        movements.filter(
            ~is_inbound() & (F.col("moved_at") > movements.agg(lookback_start).scalar())
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_out"))
        .filter(F.col("units_out") > 0)
    )
    stock = F.col("stock").cast("long")
    units_out = F.col("units_out")
    return (
        demand.join(products_with_join_key(products).filter("active"), "product_id")
        .select("product_id", "sku", "stock", "units_out")
        .withColumn("days_of_cover", ratio(stock * lookback_days, units_out))
        .withColumn(
            "units_to_order", F.ceil(units_out * cover_days / lookback_days) - stock
        )
        .filter(F.col("units_to_order") > 0)
    )


def run_reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reorder quantities needed for 30 days of stock cover."""
    return reorder_suggestions(
        *read_tables(spark, data_dir, "stock_movements", "products")
    )
