"""Parquet layouts that enable data skipping as a substitute for indexes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tillbook.functions.curves import CURVE_BITS, constant_array, hilbert_index

# Small enough for Parquet's bloom filter of 1 MB per row group to stay selective.
_ROWS_PER_ROW_GROUP = 800_000


@dataclass(frozen=True)
class ClusteredLayout:
    """Cluster files by ranges of ``key``, so a lookup reads one file or a few adjacent ones.

    Range partitioning on both key and id spreads a hot key across as many files as needed. Within
    a file, rows are sorted by the low-cardinality ``grouped_by`` columns first for page skipping.
    """

    key: str
    grouped_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The columns that this layout optimizes lookups for."""
        return [self.key, *self.grouped_by]

    def __call__(self, rows: DataFrame) -> DataFrameWriter:
        partitioned_df = rows.repartitionByRange(self.key, "id")
        return _writer_with_row_group_limit(
            partitioned_df.sortWithinPartitions(*self.grouped_by, self.key, "id")
        )


@dataclass(frozen=True)
class HilbertLayout:
    """Cluster files along a Hilbert curve over two integer columns.

    Each file covers a narrow range of both columns, so min/max statistics limit a lookup on either
    to about the square root of the file count. The curve is computed on quantile bins to even out
    gaps and skew. Within a file, rows are sorted by ``key`` for page skipping, and ``other`` has a
    bloom filter for row group skipping.
    """

    key: str
    other: str

    @property
    def columns(self) -> list[str]:
        """The columns that this layout optimizes lookups for."""
        return [self.key, self.other]

    def __call__(self, rows: DataFrame) -> DataFrameWriter:
        probabilities = constant_array(
            (n / 2**CURVE_BITS for n in range(1, 2**CURVE_BITS)), "double"
        )
        quantiles = rows.agg(
            *(F.percentile_approx(name, probabilities) for name in self.columns)
        ).first()
        binned_df = rows
        for name, axis, boundaries in zip(self.columns, ("_x", "_y"), quantiles):
            binned_df = _with_quantile(binned_df, name, axis, boundaries or [])
        indexed_df = binned_df.withColumn(
            "_place", hilbert_index(F.col("_x"), F.col("_y"))
        )
        partitioned_df = indexed_df.repartitionByRange("_place", "id").select(
            *rows.columns
        )
        return (
            _writer_with_row_group_limit(
                partitioned_df.sortWithinPartitions(*self.columns)
            )
            .option("parquet.bloom.filter.adaptive.enabled", True)
            .option(f"parquet.bloom.filter.enabled#{self.other}", True)
        )


@dataclass(frozen=True)
class PartitionedLayout:
    """Partition by ``column``, rebalancing to keep file sizes even despite skew."""

    column: str

    def __call__(self, rows: DataFrame) -> DataFrameWriter:
        return rows.hint("rebalance", self.column).write.partitionBy(self.column)


# Per-table layouts, optimized for each table's lookup and join keys.
LOOKUP_LAYOUTS = {
    "categories": ClusteredLayout("parent_id"),
    "products": ClusteredLayout("category_id"),
    "sales_orders": ClusteredLayout("customer_id", grouped_by=["status"]),
    "order_lines": HilbertLayout("product_id", "order_id"),
    "payments": ClusteredLayout("order_id"),
    "stock_movements": ClusteredLayout("product_id"),
    "reviews": ClusteredLayout("customer_id"),
}


def _writer_with_row_group_limit(rows: DataFrame) -> DataFrameWriter:
    return rows.write.option("parquet.block.row.count.limit", _ROWS_PER_ROW_GROUP)


def _with_quantile(
    rows: DataFrame, input_col: str, output_col: str, boundaries: list[int]
) -> DataFrame:
    """Add each value's quantile bin, which is the number of sorted ``boundaries`` it exceeds.

    The bin is found by a binary search unrolled into projections.
    """
    rows = rows.withColumn(output_col, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoint = F.get(
            constant_array(boundaries[2**bit - 1 :: 2 ** (bit + 1)], "long"),
            F.col(output_col),
        )
        is_above = F.when(F.col(input_col) > midpoint, 1).otherwise(0)
        rows = rows.withColumn(
            output_col, F.shiftleft(output_col, 1).bitwiseOR(is_above)
        )
    return rows
