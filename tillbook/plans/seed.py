"""Generate a complete demo shop and backfill the tables derived from orders and order lines."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.draws import DEFAULT_SEED
from tillbook.functions.money import AMOUNT, amount_sum
from tillbook.functions.terms import is_inbound
from tillbook.operators.constraints import (
    dataset_violations,
    raise_on_violations,
    raise_or_warn,
)
from tillbook.operators.groups import union_all
from tillbook.operators.ordered import number_rows
from tillbook.plans.orders import (
    TOTAL_OVERFLOW_TABLE,
    store_line_totals,
    with_line_totals,
)
from tillbook.schema import ORDER_AUDIT, STORED_TABLES
from tillbook.session import run_concurrently
from tillbook.sources.dataset import Dataset, Draft, read_tables
from tillbook.sources.literal import create_literal_df
from tillbook.sources.scratch import materialize
from tillbook.synthetic import derived, generators
from tillbook.synthetic.generators import DEFAULT_NOW

VIOLATIONS_TABLE = "rule_violations"


@dataclass(frozen=True)
class ShopSize:
    """Base row counts that determine the sizes of the other tables."""

    customers: int = 500
    products: int = 200
    orders: int = 2_000


def seed_shop(
    spark: SparkSession,
    output_dir: str | None,
    size: ShopSize = ShopSize(),
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Overwrite ``output_dir`` with a newly generated shop and return row counts per table.

    Ids restart at 1. The shop is validated against every declared rule before it is published.
    """
    draft = Draft.empty(spark, output_dir)
    draft.replace_all(
        {
            "categories": generators.generate_categories(spark, now),
            "customers": generators.generate_customers(
                spark, size.customers, seed, now
            ),
            "order_audit": create_literal_df(spark, [], ORDER_AUDIT.schema),
        }
    )
    draft.replace_all(
        {
            "products": generators.generate_products(
                draft["categories"], size.products, seed, now
            ),
            "sales_orders": generators.generate_orders(
                draft["customers"], size.orders, seed, now
            ),
        }
    )
    lines = generators.generate_order_lines(
        draft["sales_orders"], draft["products"], seed
    )
    lines = draft.replace(
        "order_lines", number_rows(materialize(lines), ["order_id", "line_no"])
    )
    draft.replace("sales_orders", with_line_totals(draft["sales_orders"], lines))
    _derive_tables(draft, seed, now, gapless=True)
    raise_on_violations(
        draft.replace(VIOLATIONS_TABLE, dataset_violations(draft, STORED_TABLES)),
        "the seed",
    )
    return _build_seed_summary(draft.publish())


def seed_shop_like(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed a synthetic shop with the same customer, product and order counts as an existing one."""
    tables = read_tables(spark, data_dir, "customers", "products", "sales_orders")
    return seed_shop(spark, output_dir, ShopSize(*(df.count() for df in tables)))


def rebuild_derived_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
    strict: bool = False,
) -> DataFrame:
    """Atomically rebuild order totals, payments, the ledger and reviews. Return control totals.

    If an order total would overflow, nothing is published. The affected orders are written to a
    report, and the control totals describe the tables that would have been written.
    """
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    totals_stored, _ = store_line_totals(draft)
    if totals_stored:
        _derive_tables(draft, seed, now)
        shop = draft.publish()
        return _compute_control_totals(
            shop["sales_orders"], shop["payments"], shop["stock_movements"]
        )

    raise_or_warn(
        f"tables not rebuilt: see {draft.location(TOTAL_OVERFLOW_TABLE)}", strict
    )
    orders = draft["sales_orders"]
    lines = draft["order_lines"]
    sales = derived.derive_sale_movements(lines, orders)
    restocks = derived.derive_restocks(draft["products"], seed, now)
    with_totals = with_line_totals(orders, lines)
    payments = with_totals.filter(F.col("total") > 0).select(
        F.col("total").alias("amount")
    )
    return _compute_control_totals(
        with_totals, payments, sales.unionByName(restocks, allowMissingColumns=True)
    )


def _compute_control_totals(
    orders: DataFrame, payments: DataFrame, movements: DataFrame
) -> DataFrame:
    def summarize(item: str, df: DataFrame, control_sum: Column) -> DataFrame:
        summary = df.agg(F.lit(item), F.count("*"), control_sum)
        return summary.toDF("item", "row_count", "control_sum")

    return union_all(
        [
            summarize("orders", orders, amount_sum("total")),
            summarize("payments", payments, amount_sum("amount")),
            summarize(
                "movements_out", movements.filter(~is_inbound()), amount_sum("quantity")
            ),
            summarize(
                "movements_in", movements.filter(is_inbound()), F.lit(None).cast(AMOUNT)
            ),
        ]
    )


def _derive_tables(
    draft: Draft, seed: int, now: datetime, gapless: bool = False
) -> None:
    """Derive payments, reviews and stock movements, and write them to the draft.

    If ids are ``gapless``, as in a generated shop, most new ids are computed from existing ones.
    """
    orders = draft["sales_orders"]
    lines = draft["order_lines"]
    products = draft["products"]

    def build_payments() -> DataFrame:
        payments = derived.derive_payments(orders, seed)
        if gapless:
            return payments.withColumn("id", F.col("order_id"))
        return number_rows(payments, ["order_id"])

    def build_reviews() -> DataFrame:
        reviews = derived.derive_reviews(lines, orders, seed)
        return number_rows(reviews, ["line_id"], computed_from=lines)

    def build_ledger() -> DataFrame:
        restocks = derived.derive_restocks(products, seed, now)
        sales = derived.derive_sale_movements(lines, orders)
        last_restock_id = products.count() * derived.RESTOCKS_PER_PRODUCT
        if gapless:
            id_offset = (F.col("product_id") - 1) * derived.RESTOCKS_PER_PRODUCT
            restocks = restocks.withColumn("id", id_offset + F.col("restock_no"))
            sales = sales.withColumn("id", last_restock_id + F.col("line_id"))
        else:
            restocks = number_rows(restocks, ["product_id", "restock_no"])
            sales = number_rows(
                sales, ["line_id"], after=last_restock_id, computed_from=lines
            )
        return restocks.unionByName(sales, allowMissingColumns=True)

    builders = {
        "payments": build_payments,
        "reviews": build_reviews,
        "stock_movements": build_ledger,
    }
    run_concurrently(
        draft.spark, lambda name: draft.replace(name, builders[name]()), builders
    )


def _build_seed_summary(shop: Dataset) -> DataFrame:
    table_stats = union_all(
        shop[table.name].agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.max("id") - F.count("*")).alias("id_gaps"),
        )
        for table in STORED_TABLES
    )
    invalid_row_count = F.count_distinct("row_id").alias("violations")
    violation_counts = (
        shop[VIOLATIONS_TABLE].groupBy("table_name").agg(invalid_row_count)
    )
    return table_stats.join(violation_counts, "table_name", "left").fillna(0)
