"""Jobs that delete or deactivate rows. All tables affected by a delete are published atomically."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.deletion import DeleteResult, delete_rows
from tillbook.operators.mutation import update_where
from tillbook.schema import CATEGORIES, CUSTOMERS, PRODUCTS, SALES_ORDERS, Table
from tillbook.sources.dataset import Dataset
from tillbook.sources.partitions import replace_rows


def purge(
    shop: Dataset, table: Table, condition: Column, output_dir: str | None
) -> DeleteResult:
    """Delete matching rows, skipping those restricted by a foreign key, and publish the result."""
    deletion = delete_rows(shop, table, condition, skip_protected=True)
    draft = shop.draft(output_dir)
    replace_rows(draft, deletion.tables)
    draft.publish()
    return deletion


def purge_inactive_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete inactive products and their reviews. Return candidates with blocking row counts."""
    deletion = purge(
        Dataset.open(spark, data_dir), PRODUCTS, ~F.col("active"), output_dir
    )
    return _with_deleted_review_count(deletion).select(
        F.col("id").alias("product_id"),
        F.col("order_lines").alias("blocking_lines"),
        F.col("stock_movements").alias("blocking_movements"),
        "deleted",
        "reviews_deleted",
    )


def purge_customers_without_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete and return customers with no orders, cascading the delete to their reviews."""
    shop = Dataset.open(spark, data_dir)
    deletion = purge(shop, CUSTOMERS, F.lit(True), output_dir)
    return (
        _with_deleted_review_count(deletion)
        .filter("deleted")
        .join(shop["customers"], "id")
        .select(F.col("id").alias("customer_id"), "email", "reviews_deleted")
    )


def purge_cancelled_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete cancelled orders with their lines, payments and audit rows. Return all affected rows.

    Their stock movements are kept with a null ``order_id``, and stock is not restored.
    """
    is_cancelled = F.col("status") == "cancelled"
    deletion = purge(
        Dataset.open(spark, data_dir), SALES_ORDERS, is_cancelled, output_dir
    )
    return deletion.effects.withColumnRenamed("deleted_id", "order_id")


def purge_empty_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete categories with no directly assigned products. Remaining children become roots."""
    deletion = purge(Dataset.open(spark, data_dir), CATEGORIES, F.lit(True), output_dir)
    new_roots = deletion.effects.filter(F.col("action") == "unlinked")
    return (
        deletion.tables["categories"]
        .join(new_roots, F.col("id") == F.col("row_id"), "left")
        .select(
            "id", "name", "parent_id", F.col("action").isNotNull().alias("became_root")
        )
    )


def retire_sold_out_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deactivate products with zero stock, preserving their history. Return all products."""
    shop = Dataset.open(spark, data_dir)
    products = shop["products"].withColumn("was_active", F.col("active"))
    updated = update_where(products, F.col("stock") == 0, active=F.lit(False))
    draft = shop.draft(output_dir)
    replace_rows(draft, {"products": updated})
    draft.publish()
    is_changed = F.col("active") != F.col("was_active")
    return updated.select("id", "sku", "stock", "active", is_changed.alias("changed"))


def _with_deleted_review_count(deletion: DeleteResult) -> DataFrame:
    reviews = deletion.effects.filter(F.col("table_name") == "reviews")
    counts = reviews.groupBy("deleted_id").count().toDF("id", "reviews_deleted")
    return deletion.requests.join(counts, "id", "left").fillna(0, "reviews_deleted")
