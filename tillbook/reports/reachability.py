"""Graph reachability reports. Traversals run to a fixpoint and handle branches and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.fixpoint import fixpoint
from tillbook.operators.groups import filter_by_batch_keys
from tillbook.sources.dataset import read_table
from tillbook.sources.scratch import materialize


def linked_products(lines: DataFrame, product_id: int) -> DataFrame:
    """Return all products reachable from a sold product through shared orders.

    ``orders_apart`` is the shortest path length, measured in orders.
    """

    def find_neighbors(frontier: DataFrame) -> DataFrame:
        frontier_lines = lines.join(frontier, "product_id", "left_semi")
        return filter_by_batch_keys(lines, frontier_lines, ["order_id"]).dropna(
            subset="product_id"
        )

    seed = lines.filter(F.col("product_id") == product_id).select("product_id")
    return fixpoint(seed, find_neighbors).withColumnRenamed("depth", "orders_apart")


def run_linked_products(
    spark: SparkSession, data_dir: str, product_id: int = 55
) -> DataFrame:
    """Report the distance, in shared orders, from one product to each reachable product."""
    return linked_products(read_table(spark, data_dir, "order_lines"), product_id)


def status_loops(audit: DataFrame) -> DataFrame:
    """Detect cycles in each order's logged status transitions.

    Each row is a ``status`` on a cycle, with the length of its shortest cycle as ``steps``.
    """
    status_changes = audit.select("order_id", "old_status", "new_status").dropna()
    transitions = materialize(
        status_changes.distinct().toDF("order_id", "status", "reached")
    )
    edges = transitions.toDF("order_id", "via", "reached")

    def extend_paths(paths: DataFrame) -> DataFrame:
        return paths.withColumnRenamed("reached", "via").join(
            edges, ["order_id", "via"]
        )

    cycles = fixpoint(transitions, extend_paths).filter("reached = status")
    return cycles.selectExpr("order_id", "status", "depth + 1 AS steps")


def run_status_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with a cycle in their status history, which indicates an anomaly."""
    return status_loops(read_table(spark, data_dir, "order_audit"))
