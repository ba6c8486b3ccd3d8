"""Range-partitioned Parquet tables that make small incremental updates cheap.

Spark locates the rows of a change set through dynamic partition pruning. An update rewrites only
the affected partitions, and the next version references them alongside the unchanged ones. Rows
appended in the meantime stay unpartitioned until the next update compacts them into partitions.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import isqrt

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillbook.operators.colocated import write_bucketed_table
from tillbook.operators.groups import filter_by_batch_keys, union_all
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.buckets import Buckets
from tillbook.sources.dataset import Dataset, Draft, TableFiles
from tillbook.sources.scratch import materialize

# Partition IDs wrap around, which caps a table's folder count regardless of its key values.
MAX_PARTITIONS = 2**14

# The target partition size is this factor times the square root of the table's row count. This
# balances the cost of rewriting one partition against the cost of listing them all.
_ROWS_PER_SQRT = 16
_MIN_FITTED_BITS = 8

_PARTITION_PATH_PATTERN = re.compile(
    r"(?P<table>.*)/v=[^/]+/(?P<key>\w+)_range_(?P<bits>\d+)=(?P<number>\d+)"
)


@dataclass(frozen=True)
class Ranges:
    """A partition spec: one partition per ``2**bits`` consecutive integer or date key values."""

    key: str
    bits: int

    @staticmethod
    def of(table: TableFiles) -> "Ranges | None":
        """Parse a table's partition spec from its partition column name, if it has one."""
        match = (
            _PARTITION_PATH_PATTERN.fullmatch(table.folders[0])
            if table.folders
            else None
        )
        return Ranges(match["key"], int(match["bits"])) if match else None

    @staticmethod
    def fitted(rows: DataFrame, key: str) -> "Ranges":
        """Choose a range width from the row count and the integer key's span, ignoring outliers."""
        row_count, bounds = rows.agg(
            F.count("*"), F.percentile_approx(key, [0.01, 0.99])
        ).first()
        span = bounds[1] - bounds[0] if bounds else 0
        num_partitions = max(isqrt(min(row_count, span)) // _ROWS_PER_SQRT, 1)
        return Ranges(
            key, min(max((span // num_partitions).bit_length(), _MIN_FITTED_BITS), 63)
        )

    @property
    def column(self) -> str:
        return f"{self.key}_range_{self.bits}"

    def is_outgrown_by(self, num_partitions: int) -> bool:
        """Return whether ``num_partitions`` exceeds about 8x the count this spec was sized for."""
        return (
            self.bits >= _MIN_FITTED_BITS
            and num_partitions > 8 * 2**self.bits / _ROWS_PER_SQRT**2
        )

    def numbered(self, rows: DataFrame) -> DataFrame:
        is_date = rows.schema[self.key].dataType == DateType()
        value = F.zeroifnull(F.unix_date(self.key) if is_date else self.key).cast(
            "long"
        )
        partition_id = F.pmod(F.shiftright(value, self.bits), F.lit(MAX_PARTITIONS))
        return rows.withColumn(self.column, partition_id.cast("int"))

    def __call__(self, rows: DataFrame) -> DataFrameWriter:
        rebalanced_df = self.numbered(rows).hint("rebalance", self.column)
        return rebalanced_df.sortWithinPartitions(
            self.column, self.key
        ).write.partitionBy(self.column)


def partition_by_id(draft: Draft, name: str) -> bool:
    """Partition a table by ``id`` if it is unpartitioned. Return whether anything was written."""
    if Ranges.of(draft.tables[name]) or not draft.tables[name].folders:
        return False
    _write_partitions(draft, name, draft[name], Ranges.fitted(draft[name], "id"))
    return True


def lookup_rows(
    dataset: Dataset, name: str, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` appear in the materialized ``lookup_df``.

    If ``lookup_df`` is small enough to broadcast, Spark scans only the matching partitions.
    """
    ranges = Ranges.of(dataset.tables[name])
    if ranges is None or ranges.key not in keys:
        return filter_by_batch_keys(dataset[name], lookup_df, keys).select(
            *dataset.tables[name].schema.names
        )
    # Dynamic partition pruning requires a filter on the lookup side, even an always-true one.
    lookup_df = ranges.numbered(lookup_df).filter(F.col(ranges.column) >= 0)
    matched_dfs = (
        filter_by_batch_keys(scan, lookup_df, [*keys, ranges.column])
        for scan in _build_partition_scans(dataset, name)
    )
    return union_all(matched_dfs).select(*dataset.tables[name].schema.names)


def prune_partitions(dataset: Dataset, name: str, ids_df: DataFrame) -> DataFrame:
    """Return a materialized table with at least the rows whose ``id`` appears in ``ids_df``."""
    if Ranges.of(dataset.tables[name]) is None:
        return dataset[name]
    return materialize(
        lookup_rows(dataset, name, materialize(ids_df.select("id").distinct()), ["id"])
    )


def replace_rows(draft: Draft, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite tables concurrently, preserving each table's bucketing or partitioning."""

    def overwrite_table(name: str) -> None:
        table = draft.tables[name]
        if ranges := Ranges.of(table):
            _write_partitions(draft, name, tables[name], ranges)
        elif table.folders and (buckets := Buckets.of(table.folders[0])):
            write_bucketed_table(draft, name, tables[name], buckets)
        else:
            draft.replace(name, tables[name])

    run_concurrently(draft.spark, overwrite_table, tables)


def rewrite_partitions(
    draft: Draft,
    name: str,
    changes_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to the partitions that contain the keys in ``changes_df``.

    The whole table is rewritten if it is unpartitioned or has outgrown its partition spec.
    ``transform`` may insert, update and delete rows with those keys, but must not modify others.
    """
    table = draft.tables[name]
    if (ranges := Ranges.of(table)) is None:
        replace_rows(draft, {name: transform(draft[name])})
        return
    keys_df = changes_df.select(ranges.key).union(
        _get_unpartitioned_files(table).read(draft.spark).select(ranges.key)
    )
    affected_partitions = {
        n
        for (n,) in ranges.numbered(keys_df).select(ranges.column).distinct().collect()
    }
    matches = filter(None, map(_PARTITION_PATH_PATTERN.fullmatch, table.folders))
    unchanged_paths = [
        match[0] for match in matches if int(match["number"]) not in affected_partitions
    ]
    num_partitions = len(unchanged_paths) + len(affected_partitions)
    if num_partitions > len(table.folders) - len(
        _get_unpartitioned_files(table).folders
    ) and ranges.is_outgrown_by(num_partitions):
        df = materialize(transform(draft[name]))
        _write_partitions(draft, name, df, Ranges.fitted(df, ranges.key))
    elif affected_partitions:
        df = union_all(_build_partition_scans(draft, name)).filter(
            F.col(ranges.column).isin(sorted(affected_partitions))
        )
        _write_partitions(
            draft, name, transform(df.drop(ranges.column)), ranges, unchanged_paths
        )


def upsert_rows(
    draft: Draft,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    ranges: Ranges | None = None,
) -> None:
    """Upsert ``rows``, which must be materialized and have unique, non-null ``keys``.

    An unpartitioned table is partitioned by ``ranges``, or by ranges fitted to the first key.
    """

    def merge_into(target_df: DataFrame) -> DataFrame:
        return (
            target_df.join(rows, list(keys), "left_anti")
            .unionByName(rows)
            .select(*target_df.columns)
        )

    if Ranges.of(draft.tables[name]):
        rewrite_partitions(draft, name, rows, merge_into)
    else:
        merged_df = merge_into(draft[name])
        _write_partitions(
            draft, name, merged_df, ranges or Ranges.fitted(merged_df, keys[0])
        )


def _write_partitions(
    draft: Draft,
    name: str,
    rows: DataFrame,
    ranges: Ranges,
    unchanged_paths: Sequence[str] = (),
) -> None:
    written = draft.write(name, rows, ranges, as_partition=True)
    new_paths = files.glob_paths(draft.spark, f"{written.folders[0]}/{ranges.column}=*")
    draft.tables[name] = replace(written, folders=(*unchanged_paths, *new_paths))


def _build_partition_scans(dataset: Dataset, name: str) -> list[DataFrame]:
    """Build scans with the partition column: one per base path, plus any unpartitioned rows."""
    table = dataset.tables[name]
    folders_by_base = defaultdict(list)
    for match in filter(None, map(_PARTITION_PATH_PATTERN.fullmatch, table.folders)):
        folders_by_base[match["table"]].append(match[0])
    ranges = Ranges.of(table)
    unpartitioned = _get_unpartitioned_files(table)
    schema = StructType([*table.schema]).add(ranges.column, "integer")
    scans = [
        dataset.spark.read.load(folders, "parquet", schema, basePath=base).select(
            *schema.names
        )
        for base, folders in folders_by_base.items()
    ]
    return (
        scans + [ranges.numbered(unpartitioned.read(dataset.spark))]
        if unpartitioned.folders
        else scans
    )


def _get_unpartitioned_files(table: TableFiles) -> TableFiles:
    folders = tuple(
        folder
        for folder in table.folders
        if not _PARTITION_PATH_PATTERN.fullmatch(folder)
    )
    return replace(table, folders=folders)
