"""Deduplicate customer accounts that share an email address.

The load job quarantines every later account with a duplicate email, along with its orders. Merging
the accounts first preserves those orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.groups import join_aggregate
from tillbook.operators.mutation import update_from
from tillbook.reports.sales import customers_with_join_key
from tillbook.sources.dataset import Dataset
from tillbook.sources.partitions import replace_rows
from tillbook.sources.scratch import materialize

MERGED_ACCOUNTS = "merged_accounts"
SUPERSEDED_REVIEWS = "superseded_reviews"


def duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Return accounts that share a trimmed, lowercased email, with their ``survivor_id``.

    The survivor is the earliest registered account. Blank emails are never treated as duplicates.
    """
    accounts = customers_with_join_key(customers).withColumn(
        "mailbox", F.lower(F.trim("email"))
    )
    oldest_id = F.min_by("customer_id", F.struct("registered_at", "customer_id"))
    duplicate_emails = (
        accounts.filter(F.col("mailbox") != "")
        .groupBy("mailbox")
        .agg(oldest_id.alias("survivor_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return join_aggregate(accounts, duplicate_emails, ["mailbox"]).drop(
        "mailbox", "holders"
    )


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge accounts with the same email into the oldest, and return the removed duplicates.

    Their orders and reviews are reassigned to the survivor, keeping the latest review per product.
    Removed rows are archived in ``merged_accounts`` and ``superseded_reviews``.
    """
    shop = Dataset.open(spark, data_dir)
    customers = shop["customers"]
    orders = shop["sales_orders"]
    reviews = shop["reviews"]
    duplicates = materialize(duplicate_accounts(customers))
    survivor_mapping = duplicates.select("customer_id", "survivor_id")
    removed = duplicates.filter(F.col("customer_id") != F.col("survivor_id"))
    removed_ids = removed.select(F.col("customer_id").alias("id"))

    def reassign_to_survivor(df: DataFrame) -> DataFrame:
        return update_from(
            df, survivor_mapping, "customer_id", customer_id=F.col("survivor_id")
        )

    draft = shop.draft(output_dir)
    superseded = draft.append(
        SUPERSEDED_REVIEWS, _superseded_reviews(reviews, survivor_mapping)
    )
    replace_rows(
        draft,
        {
            "customers": customers.join(removed_ids, "id", "left_anti"),
            "sales_orders": reassign_to_survivor(orders),
            "reviews": reassign_to_survivor(
                reviews.join(superseded, "id", "left_anti")
            ),
        },
    )
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("orders_moved"))
    merge_log = removed.join(order_counts, "customer_id", "left").fillna(
        0, "orders_moved"
    )
    merged = draft.append(MERGED_ACCOUNTS, merge_log)
    draft.publish()
    return merged


def _superseded_reviews(reviews: DataFrame, survivor_mapping: DataFrame) -> DataFrame:
    keys = ["product_id", "survivor_id"]
    affected = reviews.join(survivor_mapping, "customer_id")
    latest_id = F.max_by("id", F.struct("reviewed_at", "id"))
    latest = affected.groupBy(*keys).agg(latest_id.alias("kept"))
    return (
        join_aggregate(affected, latest, keys)
        .filter("id <> kept")
        .select(*reviews.columns)
    )
