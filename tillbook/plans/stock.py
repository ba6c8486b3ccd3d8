"""Jobs that keep product stock consistent with the stock ledger."""

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.terms import is_inbound, stock_change
from tillbook.operators.constraints import raise_or_warn
from tillbook.operators.groups import join_aggregate, union_all
from tillbook.operators.ledger import (
    MAX_STOCK,
    move_stock,
    opening_stock,
    with_stock_after,
)
from tillbook.operators.lookup import join_lookup
from tillbook.operators.mutation import insert_rows, id_high_water_mark
from tillbook.operators.ordered import number_rows
from tillbook.plans.outcomes import (
    is_applied,
    validate_feed_rows,
    get_quarantine_table_name,
    record,
    get_pending_rows,
)
from tillbook.reports.inventory import compute_ledger_balances
from tillbook.reports.sales import products_with_join_key
from tillbook.schema import ID, INT, MOVEMENT_FEED, STOCK_MOVEMENTS
from tillbook.session import run_concurrently
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.scratch import materialize, materialize_with_count
from tillbook.synthetic.derived import derive_sale_movements

# Job names recorded with the outcomes of the two feed jobs.
STATEMENT = "apply_stock_movements"
DELIVERIES = "book_inbound_deliveries"

CANDIDATE_PRODUCTS_TABLE = "products_candidate"
OVERDRAWN_PRODUCTS_TABLE = "overdrawn_products"
QUARANTINE_TABLE = get_quarantine_table_name(MOVEMENT_FEED)
UNCOVERED_SALES_TABLE = "uncovered_sales"
STOCK_OVERFLOW_TABLE = "unfit_stock"

_ERROR_TABLE_NAMES = f"{OVERDRAWN_PRODUCTS_TABLE} and {STOCK_OVERFLOW_TABLE}"


def recompute_stock_from_ledger(draft: Draft) -> tuple[bool, DataFrame]:
    """Set product stock in the draft to the ledger balances, unless any is negative or overflows.

    If the update is rejected, ``products`` is unchanged and the details are left in
    ``products_candidate``, ``overdrawn_products`` and ``unfit_stock``. Returns whether the update
    was applied, and the result for each product.
    """
    products = draft["products"]
    balances = materialize(compute_ledger_balances(draft["stock_movements"]))
    new_stock = F.coalesce("ledger_net", "stock")
    joined = products_with_join_key(products).join(balances, "product_id", "left")
    result = joined.select(
        "product_id",
        F.col("stock").alias("old_stock"),
        "ledger_net",
        new_stock.alias("new_stock"),
        (new_stock < 0).alias("overdrawn"),
    )
    candidate = joined.withColumns(
        {"id": F.col("product_id"), "stock": new_stock.try_cast(INT)}
    )
    draft.replace_all(
        {
            CANDIDATE_PRODUCTS_TABLE: candidate.select(*products.columns),
            OVERDRAWN_PRODUCTS_TABLE: result.filter("overdrawn"),
            STOCK_OVERFLOW_TABLE: _find_stock_overflows(result, "new_stock"),
        }
    )
    if applied := _error_tables_empty(draft):
        draft.rename(CANDIDATE_PRODUCTS_TABLE, "products")
    return applied, result


def reconcile_stock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replace every product's stock with its ledger balance, unless any is negative or overflows.

    Products without movements keep their current stock.
    """
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    applied, result = recompute_stock_from_ledger(draft)
    draft.publish()
    if not applied:
        raise_or_warn(
            f"stock not reconciled: see {_ERROR_TABLE_NAMES} in {draft.root}", strict
        )
    return result.withColumn("applied", F.lit(applied))


def validate_movements(shop: Dataset, movements: DataFrame) -> DataFrame:
    """Validate rows against the movement feed's rules and add each product's ``opening_stock``."""
    return validate_feed_rows(shop, MOVEMENT_FEED, movements, opening_stock="stock")


def record_movements(draft: Draft, movements: DataFrame) -> tuple[bool, DataFrame]:
    """Apply a batch of movements to the ledger and product stock atomically.

    ``movements`` must be deduplicated and match the feed schema. The batch is rejected if any
    running balance, in ``seq`` order, overflows or drops below 0, even if a later delivery would
    restore it. Its valid rows then remain pending. Invalid rows go to ``movement_feed_quarantine``
    either way. Returns whether the batch was applied, and its impact on each product.
    """
    validated = validate_movements(draft, movements)
    valid = validated.filter(is_applied())
    is_overdrawn = F.isnotnull("first_overdraw_seq")
    is_out_of_range = is_overdrawn | (F.col("highest_balance") > MAX_STOCK)
    tasks = [
        lambda: materialize_with_count(
            _compute_stock_impact(opening_stock(draft), valid), is_out_of_range
        ),
        lambda: record(
            draft, MOVEMENT_FEED, validated.filter(~is_applied()), STATEMENT
        ),
    ]
    (impact, violation_count), _ = run_concurrently(draft.spark, call, tasks)
    overflows = _find_stock_overflows(impact, "highest_balance")
    draft.replace_all(
        {
            OVERDRAWN_PRODUCTS_TABLE: impact.filter(is_overdrawn),
            STOCK_OVERFLOW_TABLE: overflows,
        }
    )
    if not violation_count:
        record(
            draft, MOVEMENT_FEED, record_validated_movements(draft, valid), STATEMENT
        )
    return not violation_count, impact.drop("highest_balance")


def apply_stock_movements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply pending movements unless stock would go out of range; return the impact per product."""
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    applied, impact = record_movements(draft, get_pending_rows(draft, MOVEMENT_FEED))
    draft.publish()
    if not applied:
        raise_or_warn(
            f"movements not applied: see {_ERROR_TABLE_NAMES} in {draft.root}", strict
        )
    stock_after = F.col("opening_stock") + (
        F.col("net_change") if applied else F.lit(0)
    )
    return impact.withColumns(
        {"applied": F.lit(applied), "stock_after": stock_after.cast("long")}
    )


def book_deliveries(draft: Draft) -> tuple[bool, DataFrame]:
    """Record the feed's valid pending deliveries, leaving its other rows pending.

    Nothing is recorded if any stock would overflow. Returns whether the deliveries were applied,
    and the rows that were or would have been recorded.
    """
    inbound = get_pending_rows(draft, MOVEMENT_FEED).filter(is_inbound())
    valid = validate_movements(draft, inbound).filter(is_applied())
    closing_stock = (F.max("opening_stock") + F.sum("quantity")).alias("closing")
    overflows = _find_stock_overflows(
        valid.groupBy("product_id").agg(closing_stock), "closing"
    )
    if not draft.replace(STOCK_OVERFLOW_TABLE, overflows).isEmpty():
        return False, _with_ledger_ids(draft, valid)
    recorded = record_validated_movements(draft, valid)
    record(draft, MOVEMENT_FEED, recorded, DELIVERIES)
    return True, recorded


def book_inbound_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Record the feed's valid deliveries and return each with its ledger id and resulting stock.

    If any stock would overflow, nothing is recorded and ``unfit_stock`` lists those products.
    """
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    applied, deliveries = book_deliveries(draft)
    draft.publish()
    if not applied:
        raise_or_warn(
            f"deliveries not booked: see {STOCK_OVERFLOW_TABLE} in {draft.root}", strict
        )
    return with_stock_after(deliveries, "seq").select(
        "seq",
        F.col("id").alias("movement_id"),
        "product_id",
        "quantity",
        "moved_at",
        "stock_after",
    )


def book_missed_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing ledger rows for sales of known products and return the inserted rows.

    The new rows reduce stock like any other sale. Each product's sales are recorded in line order
    until its stock runs out, and the rest are written to ``uncovered_sales``.
    """
    shop = Dataset.open(spark, data_dir)
    sale_keys = ["order_id", "product_id"]
    recorded_sales = (
        shop["stock_movements"]
        .filter(F.col("kind") == "out")
        .select(*sale_keys)
        .distinct()
    )
    sale_lines = shop["order_lines"].filter(F.col("quantity") > 0)
    unmatched_lines = materialize(
        join_aggregate(sale_lines, recorded_sales, sale_keys, "left_anti")
    )
    missing_movements = materialize(
        derive_sale_movements(unmatched_lines, shop["sales_orders"])
    )
    with_opening_stock = materialize(
        join_lookup(missing_movements, opening_stock(shop), "product_id", "line_id")
    )
    movements = with_stock_after(with_opening_stock, "line_id")
    is_covered = F.col("stock_after") >= 0
    draft = shop.draft(output_dir)
    draft.replace(
        UNCOVERED_SALES_TABLE,
        movements.filter(~is_covered).select("line_id", *sale_keys, "quantity"),
    )
    inserted = insert_rows(
        draft, STOCK_MOVEMENTS, movements.filter(is_covered), ["line_id"]
    )
    draft.publish()
    return inserted


def record_validated_movements(draft: Draft, movements: DataFrame) -> DataFrame:
    """Append feed rows to the ledger, update stock and return the rows with their ledger ``id``.

    The rows must already be materialized and checked against the stock limits.
    """
    with_ids = _with_ledger_ids(draft, movements)
    entries = with_ids.withColumn("order_id", F.lit(None).cast(ID))
    tasks = [
        lambda: draft.append("stock_movements", entries),
        lambda: move_stock(draft, with_ids),
    ]
    run_concurrently(draft.spark, call, tasks)
    return with_ids


def _with_ledger_ids(draft: Draft, movements: DataFrame) -> DataFrame:
    return materialize(
        number_rows(
            movements, ["seq"], after=id_high_water_mark(draft, "stock_movements")
        )
    )


def _find_stock_overflows(products: DataFrame, stock_col: str) -> DataFrame:
    overflows = products.filter(F.col(stock_col) > MAX_STOCK)
    return overflows.select("product_id", F.col(stock_col).alias("stock"))


def _error_tables_empty(draft: Draft) -> bool:
    return union_all(
        draft[name].select()
        for name in (OVERDRAWN_PRODUCTS_TABLE, STOCK_OVERFLOW_TABLE)
    ).isEmpty()


def _compute_stock_impact(
    opening_balances: DataFrame, movements: DataFrame
) -> DataFrame:
    balance = F.col("stock_after")
    impact = (
        with_stock_after(movements, "seq")
        .groupBy("product_id")
        .agg(
            F.sum(stock_change()).alias("net_change"),
            F.min(balance).alias("lowest_balance"),
            F.max(balance).alias("highest_balance"),
            F.min(F.when(balance < 0, F.col("seq"))).alias("first_overdraw_seq"),
        )
    )
    return (
        opening_balances.join(impact, "product_id", "left")
        .fillna(0, "net_change")
        .withColumn("lowest_balance", F.least("opening_stock", "lowest_balance"))
    )
