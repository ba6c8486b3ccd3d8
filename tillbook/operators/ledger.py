"""Keep product stock levels in sync with inserts into the stock ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.terms import stock_change
from tillbook.operators.ordered import RunningSum, ordered_groups
from tillbook.sources.dataset import Dataset, Draft
from tillbook.sources.partitions import rewrite_partitions

# Maximum value of the 32-bit stock column.
MAX_STOCK = 2**31 - 1


def opening_stock(dataset: Dataset) -> DataFrame:
    return dataset["products"].select("id", "stock").toDF("product_id", "opening_stock")


def with_stock_after(movements: DataFrame, order_col: str) -> DataFrame:
    """Add the running balance ``stock_after`` to materialized movements with ``opening_stock``."""
    groups = ordered_groups(movements, "product_id", [order_col]).add(
        net=RunningSum(stock_change())
    )
    return groups.rows.withColumn("stock_after", F.col("opening_stock") + F.col("net"))


def is_valid_stock(stock_col: str) -> Column:
    """Check that a balance is non-negative and fits in the stock column."""
    return F.col(stock_col).between(0, MAX_STOCK)


def move_stock(draft: Draft, movements: DataFrame) -> None:
    """Apply movements to product stock. The caller must have checked them for overflow."""
    net_changes = (
        movements.groupBy("product_id").agg(F.sum(stock_change())).toDF("id", "net")
    )

    def apply_net_changes(products: DataFrame) -> DataFrame:
        new_stock = F.col("stock") + F.zeroifnull("net")
        return products.join(net_changes, "id", "left").withColumn("stock", new_stock)

    rewrite_partitions(draft, "products", net_changes, apply_net_changes)
