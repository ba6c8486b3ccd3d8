"""Dataset integrity checks. Each compares an observed count with an expected value or threshold."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import eq, gt, lt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import from_cents
from tillbook.operators.constraints import Tables
from tillbook.operators.groups import union_all
from tillbook.operators.skew import repartition_parent
from tillbook.reports.sales import (
    orders_with_join_key,
    aggregate_lines_by_order,
    join_lines_to_orders,
)
from tillbook.schema import SETTLED_STATUSES
from tillbook.sources.dataset import Dataset, read_table
from tillbook.sources.literal import create_literal_df

# The comparison operator and threshold that an observed count must satisfy.
Requirement = tuple[Callable[[Column, int], Column], int]

_ROW_COUNT_TABLES = ("customers", "products", "sales_orders", "categories")

# Checks whose count must be 0.
_VIOLATION_CHECKS = (
    "dangling_parents",
    "cost_not_below_price",
    "total_mismatches",
    "unsuccessful_payments",
    "duplicate_reviews",
    "unverified_reviews",
    "movement_surplus",
)


@dataclass(frozen=True)
class Expectations:
    """Expected counts and thresholds. The defaults match a dataset seeded at the default size."""

    customers: int = 500
    products: int = 200
    sales_orders: int = 2_000
    categories: int = 16
    roots: int = 4
    categories_used_above: int = 5
    largest_category_below: int = 200
    buyers_above: int = 100

    @property
    def requirements(self) -> dict[str, Requirement]:
        return {
            **{
                name: (eq, getattr(self, name))
                for name in (*_ROW_COUNT_TABLES, "roots")
            },
            "categories_used": (gt, self.categories_used_above),
            "largest_category": (lt, self.largest_category_below),
            "buyers": (gt, self.buyers_above),
            **dict.fromkeys(_VIOLATION_CHECKS, (eq, 0)),
        }


def integrity_tests(shop: Tables, expected: Expectations = Expectations()) -> DataFrame:
    """Return ``(check_name, observed, passed)`` for all fifteen checks, passing or failing.

    Checks share table scans where possible, and their metrics are summed in one final aggregation.
    """
    orders = shop["sales_orders"]
    lines = shop["order_lines"]
    metrics = [
        _build_check_metrics(shop["customers"], customers=F.lit(1)),
        _category_metrics(shop["categories"]),
        _product_metrics(shop["products"]),
        _buyer_metrics(orders),
        _order_total_metrics(orders, lines),
        _payment_metrics(orders, shop["payments"]),
        _review_metrics(shop["reviews"], lines, orders),
        _build_check_metrics(
            shop["stock_movements"], movement_surplus=F.col("kind") == "out"
        ),
    ]
    return _evaluate_checks(union_all(metrics), expected.requirements)


def all_passed(results: DataFrame) -> bool:
    """Return whether every check in ``results`` passed."""
    return results.filter(~F.col("passed")).isEmpty()


def run_integrity_tests(
    spark: SparkSession, data_dir: str, expected: Expectations = Expectations()
) -> DataFrame:
    """Run all integrity checks and return each with its observed value; see also ``all_passed``."""
    return integrity_tests(Dataset.open(spark, data_dir), expected)


def run_row_count_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that table row counts match the default expectations."""
    shop = Dataset.open(spark, data_dir)
    metrics = union_all(
        _build_check_metrics(shop[name], **{name: F.lit(1)})
        for name in _ROW_COUNT_TABLES
    )
    return _evaluate_default_checks(metrics, *_ROW_COUNT_TABLES)


def run_category_spread_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that products are distributed across enough categories.

    This catches seed data in which a single random value was reused for every product.
    """
    metrics = _product_metrics(read_table(spark, data_dir, "products"))
    return _evaluate_default_checks(metrics, "categories_used", "largest_category")


def run_buyer_spread_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that orders are distributed across enough distinct customers."""
    return _evaluate_default_checks(
        _buyer_metrics(read_table(spark, data_dir, "sales_orders")), "buyers"
    )


def _category_metrics(categories: DataFrame) -> DataFrame:
    parents = categories.selectExpr("id AS parent_id", "true AS exists").distinct()
    return _build_check_metrics(
        categories.join(parents, "parent_id", "left"),
        categories=F.lit(1),
        roots=F.isnull("parent_id"),
        dangling_parents=F.isnotnull("parent_id") & F.isnull("exists"),
    )


def _product_metrics(products: DataFrame) -> DataFrame:
    unprofitable_count = F.count_if(F.col("cost") >= F.col("price")).alias(
        "unprofitable"
    )
    return (
        products.groupBy("category_id")
        .agg(F.count("*").alias("size"), unprofitable_count)
        .agg(
            F.sum("size").alias("products"),
            F.count("*").alias("categories_used"),
            F.max("size").alias("largest_category"),
            F.sum("unprofitable").alias("cost_not_below_price"),
        )
        .unpivot([], None, "check_name", "term")
    )


def _buyer_metrics(orders: DataFrame) -> DataFrame:
    orders_per_buyer = orders.groupBy("customer_id").count()
    return _build_check_metrics(
        orders_per_buyer, buyers=F.lit(1), sales_orders=F.col("count")
    )


def _order_total_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    keyed_orders = repartition_parent(orders_with_join_key(orders), "order_id", lines)
    return _build_check_metrics(
        aggregate_lines_by_order(lines).join(keyed_orders, "order_id", "left"),
        total_mismatches=F.col("total") != from_cents(F.col("cents")),
        movement_surplus=-F.col("line_count"),
    )


def _payment_metrics(orders: DataFrame, payments: DataFrame) -> DataFrame:
    settled_orders = orders_with_join_key(orders).filter(
        F.col("status").isin(*SETTLED_STATUSES)
    )
    unsuccessful_counts = (
        payments.filter(F.col("status") != "succeeded").groupBy("order_id").count()
    )
    return _build_check_metrics(
        unsuccessful_counts.join(
            repartition_parent(settled_orders, "order_id", payments), "order_id"
        ),
        unsuccessful_payments=F.col("count"),
    )


def _review_metrics(
    reviews: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    group_keys = ["product_id", "customer_id"]
    reviews_and_purchases = reviews.select(
        *group_keys, F.lit(1).alias("is_review")
    ).union(join_lines_to_orders(lines, orders).select(*group_keys, F.lit(0)))
    review_stats = reviews_and_purchases.groupBy(*group_keys).agg(
        F.sum("is_review").alias("reviews"), F.min("is_review").alias("never_bought")
    )
    return _build_check_metrics(
        review_stats.filter("reviews > 0"),
        duplicate_reviews=F.col("reviews") > 1,
        unverified_reviews=F.col("reviews") * F.col("never_bought"),
    )


def _build_check_metrics(rows: DataFrame, **checks: Column) -> DataFrame:
    """Return each row's contribution to each check's count. A true condition counts as 1."""
    metrics = rows.select(
        *(expr.cast("long").alias(name) for name, expr in checks.items())
    )
    return metrics.unpivot([], None, "check_name", "term")


def _evaluate_checks(
    metrics: DataFrame, requirements: Mapping[str, Requirement]
) -> DataFrame:
    zero_metrics = create_literal_df(
        metrics.sparkSession, [(name, 0) for name in requirements], metrics.schema
    )
    pass_conditions = [
        F.when(F.col("check_name") == name, compare(F.col("observed"), threshold))
        for name, (compare, threshold) in requirements.items()
    ]
    return (
        zero_metrics.union(metrics.filter(F.col("check_name").isin(*requirements)))
        .groupBy("check_name")
        .agg(F.sum("term").alias("observed"))
        .withColumn("passed", F.coalesce(*pass_conditions))
    )


def _evaluate_default_checks(metrics: DataFrame, *check_names: str) -> DataFrame:
    return _evaluate_checks(
        metrics, {name: Expectations().requirements[name] for name in check_names}
    )
