"""Storage jobs: bucketing for joins, partitioning for small updates and compaction of appends."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.colocated import join_orders, write_bucketed_table
from tillbook.operators.groups import count_rows
from tillbook.quality.copies import verify_copies
from tillbook.quality.statistics import key_statistics
from tillbook.session import run_concurrently, get_shuffle_partitions
from tillbook.sources.buckets import Buckets
from tillbook.sources.dataset import Dataset, Draft, TableFiles
from tillbook.sources.literal import create_literal_df
from tillbook.sources.partitions import (
    Ranges,
    partition_by_id,
    replace_rows,
    rewrite_partitions,
)

# Join key column for each table that is joined on order id.
ORDER_KEY_COLUMNS = {
    "sales_orders": "id",
    "order_lines": "order_id",
    "payments": "order_id",
    "order_audit": "order_id",
}

# Tables that receive in-place updates rather than being append-only.
UPDATED_TABLES = ("products", "sales_orders")

_ROWS_PER_BUCKET = 10_000_000
_MAX_BUCKETS = 100_000


def write_bucketed_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish orders, lines, payments and the status log, bucketed identically by order id.

    They can then be joined and grouped by order without a shuffle. By default the number of
    ``buckets`` scales with the largest table. Returns statistics for the four join keys.
    """
    shop = _publish_bucketed(Dataset.open(spark, data_dir).draft(output_dir), buckets)
    return key_statistics(
        {name: shop[name].select(key) for name, key in ORDER_KEY_COLUMNS.items()}
    )


def bucketed_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join lines to their orders with a bucketed join, bucketing the tables first if needed."""
    shop = Dataset.open(spark, data_dir)
    table_folders = (
        shop.tables[name].folders for name in ("sales_orders", "order_lines")
    )
    if not all(folders and Buckets.of(folders[0]) for folders in table_folders):
        shop = _publish_bucketed(shop.draft(output_dir))
    return join_orders(shop, "order_lines", "line_id")


def write_partitioned_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish products and orders partitioned by id, so jobs rewrite only affected partitions."""
    shop = prepare_partitioned_shop(spark, data_dir, output_dir)
    return count_rows({name: shop[name] for name in UPDATED_TABLES})


def prepare_partitioned_shop(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Dataset:
    """Return the dataset in ``output_dir``, partitioning ``UPDATED_TABLES`` first if needed."""
    shop = Dataset.open(spark, data_dir)
    draft = shop.draft(output_dir)
    return (
        draft.publish()
        if partition_updated_tables(draft) or draft.root != shop.root
        else shop
    )


def partition_updated_tables(draft: Draft) -> bool:
    """Partition ``UPDATED_TABLES`` by id and return whether any was previously unpartitioned."""
    return any(
        run_concurrently(
            draft.spark, lambda name: partition_by_id(draft, name), UPDATED_TABLES
        )
    )


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_folders: int = 16,
) -> DataFrame:
    """Compact each table's appended folders and return the folder counts before and after.

    A table's first folder, which usually holds most of its data, is kept, as are unaffected
    partitions. Bucketed tables are rewritten to include the appended rows, so that reports can
    join them without a shuffle.
    """
    shop = Dataset.open(spark, data_dir)
    draft = shop.draft(output_dir)
    fragmented_tables = {
        name: t
        for name, t in shop.tables.items()
        if len(t.folders) > max(max_folders, 2)
    }
    for name, table in fragmented_tables.items():
        if Ranges.of(table):
            rewrite_partitions(
                draft, name, draft[name].filter(F.lit(False)), lambda df: df
            )
        elif Buckets.of(table.folders[0]):
            replace_rows(draft, {name: draft[name]})
        else:
            appended = TableFiles(table.folders[1:], table.schema).read(spark)
            draft.tables[name] = TableFiles(table.folders[:1], table.schema)
            draft.append(name, appended.hint("rebalance"))
    published_tables = draft.publish().tables
    counts = [
        (name, len(t.folders), len(published_tables[name].folders))
        for name, t in fragmented_tables.items()
    ]
    return create_literal_df(
        spark, counts, "table_name string, folders_before int, folders_after int"
    )


def _publish_bucketed(draft: Draft, buckets: int | None = None) -> Dataset:
    originals = {name: draft[name] for name in ORDER_KEY_COLUMNS}
    if buckets is None:
        required_buckets = ceil(
            count_rows(originals).agg(F.max("row_count")).first()[0] / _ROWS_PER_BUCKET
        )
        buckets = min(
            max(required_buckets, get_shuffle_partitions(draft.spark)), _MAX_BUCKETS
        )

    def write_table(name: str) -> None:
        write_bucketed_table(
            draft, name, originals[name], Buckets(ORDER_KEY_COLUMNS[name], buckets)
        )

    run_concurrently(draft.spark, write_table, ORDER_KEY_COLUMNS)
    verify_copies(originals, {name: draft[name] for name in originals})
    return draft.publish()
