"""Bucketed tables, which can be joined and aggregated on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog. The bucket spec is encoded in the folder name,
so any session can register the folder as an external table and no persistent metastore is needed.
"""

import re
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.files import iter_input_folders


@dataclass(frozen=True)
class Buckets:
    """A bucket spec: ``count`` files, hash-partitioned and sorted by ``key``."""

    key: str
    count: int

    @staticmethod
    def of(folder: str) -> "Buckets | None":
        match = re.search(r"/(\w+)-in-(\d+)-buckets$", folder)
        return Buckets(match[1], int(match[2])) if match else None

    def write(self, df: DataFrame, parent: str) -> str:
        """Write ``df`` to a new bucketed folder under ``parent`` and return its path."""
        folder = f"{parent}/{self.key}-in-{self.count}-buckets"
        # Repartitioning uses the same hash as bucketing, so each task writes exactly one file.
        writer = df.repartition(self.count, self.key).write.bucketBy(
            self.count, self.key
        )
        writer.sortBy(self.key).saveAsTable(
            _get_catalog_table_name(folder), "parquet", path=folder
        )
        return folder

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        name = _get_catalog_table_name(folder)
        location = re.sub(r"['\\]", r"\\\g<0>", folder)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS "
            f"LOCATION '{location}'"
        )
        return spark.table(name)


def is_bucketed_scan(df: DataFrame) -> bool:
    """Return whether all input files of ``df`` are in a single bucketed folder."""
    folders = iter_input_folders(df)
    first = next(folders, "")
    return Buckets.of(first) is not None and all(folder == first for folder in folders)


def _get_catalog_table_name(folder: str) -> str:
    return f"tillbook_buckets_{sha256(folder.encode()).hexdigest()[:16]}"
