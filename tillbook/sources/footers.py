"""Read file schemas and row counts from Parquet footers."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.files import (
    list_input_files,
    resolve_arrow_path,
    iter_parquet_row_counts,
)
from tillbook.sources.shipping import ship_package

_MAX_FOOTERS = 16


def may_exceed_row_count(df: DataFrame, max_rows: int) -> bool:
    """Return whether a stored table, or a subset of one, may have more than ``max_rows`` rows.

    For Parquet, no Spark job is triggered: footer row counts are summed until they exceed the
    limit, which takes just one footer for a large table. A table with many files is assumed to be
    large. Other sources fall back to ``count()``.
    """
    paths = list_input_files(df, _MAX_FOOTERS)
    if paths is None:
        return True
    if paths and all(path.endswith(".parquet") for path in paths):
        running_totals = accumulate(iter_parquet_row_counts(df.sparkSession, paths))
        return any(total > max_rows for total in running_totals)
    return df.count() > max_rows


def read_distinct_schemas(
    spark: SparkSession, folders: Sequence[str]
) -> Iterator[tuple[str, StructType]]:
    """Yield ``(sample path, schema)`` per distinct schema. Tasks read every footer but no data.

    Schema merging is avoided because it would hide columns missing from only some of the files.
    """

    @F.arrow_udf("string")
    def signature(paths: pa.Array) -> pa.Array:
        return pa.array(map(_read_schema_signature, paths.to_pylist()), pa.string())

    ship_package(spark)
    files_df = spark.read.load(list(folders), "binaryFile", recursiveFileLookup=True)
    samples_df = (
        files_df.groupBy(signature("path"))
        .agg(F.min("path").alias("path"))
        .select("path")
    )
    for (path,) in samples_df.collect():
        yield path, spark.read.parquet(path).schema


def _read_schema_signature(uri: str) -> str:
    file_system, path = resolve_arrow_path(uri)
    return str(pq.read_metadata(path, filesystem=file_system).schema).partition("\n")[2]
