"""Small DataFrames built from literal values."""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Collection[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python workers."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(row_type.names)
    }
    return spark.createDataFrame(pa.table(columns), row_type.toNullable())
