"""Unique key and foreign key checks for the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.constraints import (
    Tables,
    find_orphan_rows,
    dataset_violations,
    find_duplicate_rows,
)
from tillbook.operators.groups import union_all
from tillbook.schema import STORED_TABLES, Field, Table
from tillbook.session import run_concurrently
from tillbook.sources.dataset import Dataset


def shared_unique_values(shop: Tables) -> DataFrame:
    """Return all rows with a duplicate SKU, email or review key, including the first occurrence."""
    return union_all(
        find_duplicate_rows(shop[table.name], table.unique.columns).select(
            F.lit(table.name).alias("table_name"),
            F.lit(table.unique.name).alias("rule"),
            F.col("id").alias("row_id"),
            "first_id",
            "copies",
        )
        for table in STORED_TABLES
        if table.unique
    )


def run_shared_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows that violate a unique constraint."""
    return shared_unique_values(Dataset.open(spark, data_dir))


def dangling_references(shop: Dataset) -> DataFrame:
    """Return non-null foreign keys with no parent row. Only direct references are checked."""

    def find_orphans(reference: tuple[Table, Field]) -> DataFrame:
        table, foreign_key = reference
        return find_orphan_rows(
            shop[table.name], foreign_key, shop[foreign_key.references]
        ).select(
            F.lit(table.name).alias("table_name"),
            F.lit(foreign_key.name).alias("column_name"),
            F.col("id").alias("row_id"),
            F.col(foreign_key.name).alias("missing_id"),
        )

    references = [
        (table, foreign_key)
        for table in STORED_TABLES
        for foreign_key in table.foreign_keys
    ]
    return union_all(run_concurrently(shop.spark, find_orphans, references))


def run_dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys that reference a missing row."""
    return dangling_references(Dataset.open(spark, data_dir))


def run_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of all declared constraints in the stored tables, by row and rule."""
    return dataset_violations(Dataset.open(spark, data_dir), STORED_TABLES)
