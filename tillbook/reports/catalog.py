"""Category hierarchy reports. All of them exclude categories that are unreachable from a root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import amount_sum
from tillbook.functions.sketches import distinct_estimate, distinct_sketch
from tillbook.operators.hierarchy import PathAccumulator, ancestor_pairs, rooted_nodes
from tillbook.reports.sales import (
    products_with_join_key,
    aggregate_lines_by_product,
    join_lines_to_orders,
)
from tillbook.sources.dataset import read_table, read_tables

PATH_SEPARATOR = " > "


def category_tree(categories: DataFrame, collation: str | None = None) -> DataFrame:
    """Return each category's depth and breadcrumb path, sorted by path.

    Paths sort by code point unless a ``collation`` such as ``"es"`` is given.
    """
    path = PathAccumulator(
        F.col("name"),
        lambda suffix, prefix: F.concat(prefix, F.lit(PATH_SEPARATOR), suffix),
    )
    return (
        rooted_nodes(categories.select("id", "name", "parent_id"), path=path)
        .select("id", "name", "parent_id", F.col("level").cast("int"), "path")
        .orderBy(F.collate("path", collation) if collation else "path", "id")
    )


def run_category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the depth and breadcrumb path of every reachable category, for navigation."""
    return category_tree(read_table(spark, data_dir, "categories"))


def category_ancestors(categories: DataFrame) -> DataFrame:
    """Build a closure table that pairs each category with itself and all of its ancestors."""
    return ancestor_pairs(categories).select(
        F.col("id").alias("category_id"), "ancestor_id", "distance", "root_id"
    )


def run_category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all ancestor-descendant pairs, for joining or filtering by subtree."""
    return category_ancestors(read_table(spark, data_dir, "categories"))


def category_revenue_rollup(
    categories: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute each category's direct and subtree sales, regardless of order status.

    Sales are pre-aggregated to one row per category before being rolled up to its ancestors.
    """
    direct_sales = (
        products_with_join_key(products)
        .join(aggregate_lines_by_product(lines), "product_id", "left")
        .groupBy(F.col("category_id").alias("id"))
        .agg(
            amount_sum("revenue").alias("revenue"),
            F.sum("units_sold").alias("units"),
            F.count("*").alias("products"),
        )
    )
    ancestor_level = (F.col("level") - F.col("distance")).cast("int")
    return (
        ancestor_pairs(categories)
        .join(direct_sales, "id", "left")
        .groupBy(
            F.col("ancestor_id").alias("category_id"), ancestor_level.alias("level")
        )
        .agg(
            amount_sum("revenue", where=F.col("distance") == 0).alias("own_revenue"),
            amount_sum("revenue").alias("subtree_revenue"),
            F.zeroifnull(F.sum("units")).alias("subtree_units"),
            F.zeroifnull(F.sum("products")).alias("subtree_products"),
        )
    )


def run_category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales rolled up the category tree, for comparing subtrees."""
    return category_revenue_rollup(
        *read_tables(spark, data_dir, "categories", "products", "order_lines")
    )


def approx_category_buyers(
    categories: DataFrame, products: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Estimate the number of distinct buyers in each category's subtree.

    One HyperLogLog sketch is built per product. The sketches are then merged by category and by
    ancestor, so individual order lines never need to be rolled up.
    """
    category_sketches = (
        join_lines_to_orders(lines, orders)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines"), distinct_sketch("customer_id").alias("buyers")
        )
        .join(products_with_join_key(products), "product_id")
        .groupBy(F.col("category_id").alias("id"))
        .agg(F.sum("lines").alias("lines"), F.hll_union_agg("buyers").alias("buyers"))
    )
    return (
        ancestor_pairs(categories)
        .join(category_sketches, "id")
        .groupBy(F.col("ancestor_id").alias("category_id"))
        .agg(
            F.sum("lines").alias("line_count"),
            distinct_estimate(F.hll_union_agg("buyers"), F.sum("lines")).alias(
                "buyers_estimate"
            ),
        )
    )


def run_approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate distinct buyer count for each category subtree."""
    return approx_category_buyers(
        *read_tables(
            spark, data_dir, "categories", "products", "order_lines", "sales_orders"
        )
    )
