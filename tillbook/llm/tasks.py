"""Helpers for running this package's NumPy code in Spark tasks on size-bounded chunks of text."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.text import utf8
from tillbook.sources.shipping import ship_package

CHUNK_BYTES = 4 * 2**20


def chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices exceeding ``chunk_bytes`` by at most one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))


def map_text_chunks(
    spark: SparkSession, func: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column as UTF-8 bytes, treating null as empty."""

    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].to_pylist()) for chunk in chunks(texts)]
        )

    ship_package(spark)
    return F.arrow_udf(apply_to_chunks, result_type)(utf8())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` to each group with ``applyInArrow``.

    The caller is responsible for bounding group sizes.
    """
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)
