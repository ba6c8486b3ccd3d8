"""Point-in-time restore of the shop dataset, for running reports as of a past date."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.terms import stock_change
from tillbook.operators.constraints import raise_or_warn
from tillbook.operators.groups import union_all
from tillbook.operators.ledger import is_valid_stock
from tillbook.plans.stock import STOCK_OVERFLOW_TABLE
from tillbook.schema import ID, TIMESTAMP, INT, STORED_TABLES, TEXT, Table
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.scratch import materialize

DEFAULT_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def restore_shop_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    strict: bool = False,
) -> DataFrame:
    """Publish a snapshot as of just before ``cutoff`` to a separate directory and list its rows.

    Order status is rebuilt from the audit log and product stock from the ledger; rows without any
    history keep their current values. Negative or overflowing stock is reported in ``unfit_stock``.
    If any stock value overflows its column type, nothing is published.
    """
    shop = Dataset.open(spark, data_dir)
    draft = Draft.empty(spark, output_dir)
    if draft.root == shop.root:
        raise ValueError("a past state needs a folder apart from the current shop")
    snapshot = {
        table.name: _filter_before_cutoff(table, shop[table.name], cutoff)
        for table in STORED_TABLES
    }
    order_ids = snapshot["sales_orders"].select(F.col("id").alias("order_id"))
    snapshot["order_lines"] = snapshot["order_lines"].join(
        order_ids, "order_id", "left_semi"
    )
    snapshot["sales_orders"] = with_status_at(
        snapshot["sales_orders"], shop["order_audit"], cutoff
    )
    snapshot["products"] = materialize(
        with_stock_at(snapshot["products"], shop["stock_movements"], cutoff)
    )

    invalid_stock = snapshot["products"].filter(~is_valid_stock("stock"))
    stock_report = draft.replace(
        STOCK_OVERFLOW_TABLE,
        invalid_stock.select(F.col("id").alias("product_id"), "stock"),
    )
    if stock_report.filter(F.col("stock").try_cast(INT).isNull()).isEmpty():
        draft.replace_all(snapshot)
        restored = draft.publish()
        snapshot = {name: restored[name] for name in snapshot}
    else:
        raise_or_warn(
            f"shop not restored: see {draft.location(STOCK_OVERFLOW_TABLE)}", strict
        )
    return union_all(_to_restore_report(name, df) for name, df in snapshot.items())


def with_status_at(orders: DataFrame, audit: DataFrame, cutoff: datetime) -> DataFrame:
    """Set ``status`` to the latest logged before ``cutoff``, or else the first ``old_status``."""
    sort_key = F.struct("changed_at", "id")
    latest_status = F.max_by(
        "new_status", F.when(_is_before("changed_at", cutoff), sort_key)
    )
    statuses = audit.groupBy("order_id").agg(
        F.coalesce(latest_status, F.min_by("old_status", sort_key))
    )
    return _override_column(orders, "status", statuses)


def with_stock_at(
    products: DataFrame, movements: DataFrame, cutoff: datetime
) -> DataFrame:
    """Set ``stock`` to the balance before ``cutoff``, as a long, for products in the ledger."""
    balance = F.sum(F.when(_is_before("moved_at", cutoff), stock_change()))
    return _override_column(
        products, "stock", movements.groupBy("product_id").agg(F.zeroifnull(balance))
    )


def _is_before(column: str, cutoff: datetime) -> Column:
    return F.col(column) < F.lit(cutoff)


def _filter_before_cutoff(table: Table, df: DataFrame, cutoff: datetime) -> DataFrame:
    for field in table.fields:
        if field.type == TIMESTAMP:
            df = df.filter(_is_before(field.name, cutoff))
    return df


def _override_column(df: DataFrame, column: str, overrides: DataFrame) -> DataFrame:
    joined = df.join(overrides.toDF("id", "past"), "id", "left")
    return joined.withColumn(column, F.coalesce("past", column)).drop("past")


def _to_restore_report(table_name: str, df: DataFrame) -> DataFrame:
    status = F.col("status") if table_name == "sales_orders" else F.lit(None)
    stock = F.col("stock") if table_name == "products" else F.lit(None)
    report = df.select(F.lit(table_name), "id", status.cast(TEXT), stock.cast(ID))
    return report.toDF("table_name", "row_id", "restored_status", "restored_stock")
