"""Book incoming order lines as sales, keeping lines, totals, ledger and stock consistent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.rules import violates_any_rule
from tillbook.operators.balances import compute_bounded_balances
from tillbook.operators.groups import filter_by_batch_keys
from tillbook.operators.ledger import move_stock
from tillbook.operators.lookup import join_lookup
from tillbook.operators.mutation import id_high_water_mark, update_rows
from tillbook.operators.ordered import number_rows
from tillbook.plans.intake import PROCESSED_ROWS_TABLE, typed_offers, get_pending_intake
from tillbook.schema import INTAKE_ROWS, MONEY, ORDER_LINES
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.partitions import prune_partitions
from tillbook.sources.scratch import materialize
from tillbook.synthetic.derived import derive_sale_movements

SALE_OUTCOMES_TABLE = "offered_sale_outcomes"
QUARANTINE_TABLE = "offered_sales_quarantine"

_IS_BOOKED = "outcome = 'booked'"


def book_offered_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Book incoming order lines in ``seq`` order, subject to stock, and return all outcomes.

    A row is rejected as ``invalid`` if it violates a rule, ``total`` if its order's existing lines
    have a negative sum or adding all its valid incoming lines would overflow the total, and
    ``stock`` if stock is insufficient. Every other row is ``booked``: it becomes an order line and
    an outbound movement, and the order total is recomputed from its lines. Rejected rows are
    quarantined. Each intake row is processed once, by this job or by ``append_intake_batches``.
    """
    draft = Dataset.open(spark, data_dir).draft(output_dir)
    incoming = typed_offers(ORDER_LINES, get_pending_intake(draft))
    orders = prune_partitions(
        draft, "sales_orders", incoming.selectExpr("order_id AS id")
    )
    validated = _with_validity_flag(draft, incoming, orders)
    order_sums = _compute_order_sums(draft, validated.filter("is_valid"))
    processed = _assign_outcomes(validated, order_sums)
    booked = _record_sales(draft, processed.filter(_IS_BOOKED), orders)

    rejected = processed.filter(f"NOT {_IS_BOOKED}").select(
        *INTAKE_ROWS.columns, "outcome"
    )
    outcomes = booked.select(
        "seq", "outcome", "line_id", "movement_id", "stock_after", "order_id"
    )
    outcomes = outcomes.unionByName(
        rejected.select("seq", "outcome"), allowMissingColumns=True
    )
    draft.append_all(
        {
            SALE_OUTCOMES_TABLE: outcomes,
            QUARANTINE_TABLE: rejected,
            PROCESSED_ROWS_TABLE: incoming.select("seq"),
        }
    )
    shop = draft.publish()
    totals = shop["sales_orders"].selectExpr("id AS order_id", "total AS order_total")
    return join_lookup(
        shop[SALE_OUTCOMES_TABLE], totals, "order_id", "seq", "left"
    ).drop("order_id")


def _sale_amount() -> Column:
    """Return the line amount. Unvalidated rows could overflow the integer cents used in reports."""
    return F.col("quantity") * F.col("unit_price")


def _with_validity_flag(
    shop: Dataset, incoming: DataFrame, orders: DataFrame
) -> DataFrame:
    products = prune_partitions(
        shop, "products", incoming.selectExpr("product_id AS id")
    )
    for join_key, lookup in (
        ("order_id", orders.selectExpr("id AS order_id", "true AS has_order")),
        (
            "product_id",
            products.selectExpr("id AS product_id", "bigint(stock) AS opening"),
        ),
    ):
        incoming = join_lookup(incoming, lookup, join_key, "seq", "left")
    is_valid = (
        ~violates_any_rule(ORDER_LINES)
        & F.isnotnull("has_order")
        & F.isnotnull("opening")
    )
    return materialize(incoming.withColumn("is_valid", is_valid))


def _compute_order_sums(shop: Dataset, valid_lines: DataFrame) -> DataFrame:
    """Return each affected order's ``stored_sum`` and whether its total fits all ``valid_lines``."""
    stored_lines = filter_by_batch_keys(shop["order_lines"], valid_lines, ["order_id"])
    amounts = stored_lines.select("order_id", _sale_amount(), _sale_amount()).union(
        valid_lines.select("order_id", F.lit(0), _sale_amount())
    )
    stored_sum = F.zeroifnull(F.sum("stored"))
    combined_sum = F.sum("amount")
    is_in_range = (stored_sum >= 0) & combined_sum.try_cast(MONEY).isNotNull()
    by_order = amounts.toDF("order_id", "stored", "amount").groupBy("order_id")
    return materialize(
        by_order.agg(stored_sum.alias("stored_sum"), is_in_range.alias("fits"))
    )


def _assign_outcomes(validated: DataFrame, order_sums: DataFrame) -> DataFrame:
    with_sums = materialize(
        join_lookup(validated, order_sums, "order_id", "seq", "left")
    )
    withdrawals = with_sums.filter("is_valid AND fits").selectExpr(
        "product_id AS account", "seq", "-bigint(quantity) AS change", "opening"
    )
    balances = compute_bounded_balances(withdrawals).selectExpr(
        "seq", "accepted", "balance AS stock_after"
    )
    outcome = (
        F.when(~F.col("is_valid"), "invalid")
        .when(~F.col("fits"), "total")
        .when(~F.col("accepted"), "stock")
        .otherwise("booked")
    )
    outcome_cols = {"outcome": outcome, "stock_after": F.col("stock_after").cast("int")}
    return materialize(
        with_sums.join(balances, "seq", "left").withColumns(outcome_cols)
    )


def _record_sales(draft: Draft, sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Apply sales to lines, ledger, stock and totals. Return them with line and movement ids."""
    last_line_id, last_movement_id = (
        id_high_water_mark(draft, name) for name in ("order_lines", "stock_movements")
    )
    booked = materialize(number_rows(sales, ["seq"], after=last_line_id))
    movement_id = F.col("line_id") - last_line_id + last_movement_id

    lines = draft.append("order_lines", booked)
    movements = derive_sale_movements(lines, orders).withColumn("id", movement_id)
    move_stock(draft, draft.append("stock_movements", movements))
    totals = booked.groupBy("order_id").agg(F.max("stored_sum") + F.sum(_sale_amount()))
    update_rows(
        draft, "sales_orders", totals.toDF("id", "line_sum"), total=F.col("line_sum")
    )
    return booked.withColumnRenamed("id", "line_id").withColumn(
        "movement_id", movement_id
    )
