"""Reconcile the stock ledger by appending corrections. Existing ledger rows are never modified."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.terms import stock_change
from tillbook.operators.constraints import raise_or_warn
from tillbook.operators.ledger import MAX_STOCK
from tillbook.operators.lookup import join_lookup
from tillbook.operators.mutation import id_high_water_mark, update_rows
from tillbook.operators.ordered import number_rows
from tillbook.plans.orders import DEFAULT_RUN_TIME
from tillbook.plans.stock import STOCK_OVERFLOW_TABLE
from tillbook.reports.inventory import compute_ledger_balances
from tillbook.reports.sales import orders_with_join_key, products_with_join_key
from tillbook.sources.dataset import Dataset
from tillbook.sources.scratch import materialize, materialize_with_count

# Values of ``reason`` that identify the two correction types in the ledger.
SALE_CORRECTION_REASON = "Correction: units sold"
SHORTFALL_CORRECTION_REASON = "Correction: stock below zero"


def find_sale_discrepancies(shop: Dataset) -> DataFrame:
    """Return the ``change`` that reconciles ledger and units sold per existing order and product."""
    sold = shop["order_lines"].select(
        "product_id", "order_id", -F.col("quantity").cast("long")
    )
    recorded = shop["stock_movements"].select("product_id", "order_id", -stock_change())
    return (
        sold.union(recorded)
        .toDF("product_id", "order_id", "change")
        .filter(F.isnotnull("order_id"))
        .groupBy("product_id", "order_id")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
        .join(orders_with_join_key(shop["sales_orders"]), "order_id", "left_semi")
    )


def repair_stock_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Append and return ledger corrections for sale discrepancies and negative balances.

    First, add a movement for each existing order and product whose ledger entries differ from the
    units sold. Then add an inbound movement to bring each remaining negative balance to 0, and set
    stock to the resulting balance. If a correction or stock value would overflow, nothing is
    published and the affected products are written to a report.
    """
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    discrepancies = materialize(find_sale_discrepancies(draft))
    is_overflow = F.greatest(F.abs("net"), "largest_change") > MAX_STOCK
    balances, overflow_count = materialize_with_count(
        _compute_corrected_balances(draft, discrepancies), is_overflow
    )

    final_stock = balances.select("product_id", "final_stock")
    shortfalls = balances.filter("net < 0").selectExpr(
        "product_id", "-net AS change", "final_stock"
    )
    sale_changes = join_lookup(discrepancies, final_stock, "product_id", "order_id")
    changes = materialize(
        sale_changes.unionByName(shortfalls, allowMissingColumns=True)
    )
    sort_keys = ["product_id", F.isnull("order_id"), "order_id"]
    numbered = number_rows(
        changes, sort_keys, after=id_high_water_mark(draft, "stock_movements")
    )
    corrections = materialize(_build_correction_movements(numbered, now))

    if overflow_count:
        draft.replace(STOCK_OVERFLOW_TABLE, balances.filter(is_overflow).drop("stock"))
        raise_or_warn(
            f"ledger not repaired: see {draft.location(STOCK_OVERFLOW_TABLE)}", strict
        )
    else:
        update_rows(
            draft,
            "products",
            final_stock.toDF("id", "final_stock"),
            stock=F.col("final_stock"),
        )
        draft.append("stock_movements", corrections)
        draft.publish()
    return corrections.selectExpr(
        "id AS movement_id", "product_id", "order_id", "kind", "quantity", "final_stock"
    ).withColumn("applied", F.lit(not overflow_count))


def _compute_corrected_balances(shop: Dataset, discrepancies: DataFrame) -> DataFrame:
    """Return the corrected ``net`` for each existing product with movements or discrepancies."""
    balances = compute_ledger_balances(shop["stock_movements"]).select(
        "product_id", "ledger_net"
    )
    return (
        balances.unionByName(discrepancies.drop("order_id"), allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.sum(F.coalesce("ledger_net", "change", F.lit(0))).alias("net"),
            F.max(F.abs("change")).alias("largest_change"),
        )
        .join(
            products_with_join_key(shop["products"]).select("product_id", "stock"),
            "product_id",
        )
        .withColumn("final_stock", F.greatest("net", F.lit(0)))
    )


def _build_correction_movements(changes: DataFrame, now: datetime) -> DataFrame:
    return changes.withColumns(
        {
            "kind": F.when(F.col("change") > 0, "in").otherwise("out"),
            "quantity": F.abs("change"),
            "reason": F.when(
                F.isnull("order_id"), SHORTFALL_CORRECTION_REASON
            ).otherwise(SALE_CORRECTION_REASON),
            "moved_at": F.lit(now),
        }
    )
