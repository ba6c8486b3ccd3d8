"""Exact and approximate column statistics and hot key detection."""

from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    StructField,
    TimestampType,
)

from tillbook.functions.bitsets import count_distinct_in_bucket, bitmap_bucket
from tillbook.functions.money import from_cents, to_cents
from tillbook.functions.sketches import distinct_estimate, distinct_sketch
from tillbook.operators.groups import union_all
from tillbook.operators.ordered import number_rows
from tillbook.schema import MONEY, STORED_TABLES, TEXT
from tillbook.sources.dataset import Dataset, read_tables
from tillbook.sources.layout import LOOKUP_LAYOUTS
from tillbook.sources.literal import create_literal_df

# The (table, column) pairs monitored for hot keys.
MONITORED_KEYS = (
    ("sales_orders", "customer_id"),
    ("order_lines", "product_id"),
    ("stock_movements", "product_id"),
    ("products", "category_id"),
)

# Sketch counters per reported key. Bounds the count error to a sixth of the requested share.
_COUNTERS_PER_KEY = 20


class _TableColumn(NamedTuple):
    number: int
    table: str
    field: StructField


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts and the min and max of every column.

    Each column is read once and unpivoted into one row per cell. String columns share one shuffle
    by value. All other types are encoded as order-preserving longs and share a second shuffle.
    """
    columns, profiles = _list_columns(tables), []
    if string_cols := [column for column in columns if column.field.dataType == TEXT]:
        profiles.append(
            _profile_string_columns(
                _unpivot_columns(tables, string_cols, _encode_as_string)
            )
        )
    if other_cols := [column for column in columns if column.field.dataType != TEXT]:
        profiles.append(
            _profile_numeric_columns(
                _unpivot_columns(tables, other_cols, _encode_as_long)
            )
        )
    min_max_cols = {name: _format_min_max(name) for name in ("min_value", "max_value")}
    return (
        _with_column_metadata(tables, union_all(profiles))
        .withColumns(min_max_cols)
        .drop("type")
    )


def _list_columns(tables: Mapping[str, DataFrame]) -> list[_TableColumn]:
    fields = [(name, field) for name, df in tables.items() for field in df.schema]
    return [_TableColumn(index, *field) for index, field in enumerate(fields)]


def _unpivot_columns(
    tables: Mapping[str, DataFrame],
    columns: Sequence[_TableColumn],
    encode: Callable[[StructField], Column],
) -> DataFrame:
    """Unpivot columns into one ``(column_no, value)`` row per cell, scanning each table once."""
    unpivoted_dfs = []
    for name, table_cols in groupby(columns, key=lambda column: column.table):
        args = [
            arg
            for column in table_cols
            for arg in (F.lit(column.number), encode(column.field))
        ]
        stacked = F.stack(F.lit(len(args) // 2), *args).alias("column_no", "value")
        unpivoted_dfs.append(tables[name].select(stacked))
    return union_all(unpivoted_dfs)


def _with_column_metadata(
    tables: Mapping[str, DataFrame], stats: DataFrame
) -> DataFrame:
    """Add table name, column name and type to the statistics. Empty tables get counts of 0."""
    metadata = create_literal_df(
        stats.sparkSession,
        [
            (i, name, field.name, field.dataType.typeName())
            for i, name, field in _list_columns(tables)
        ],
        "column_no int, table_name string, column_name string, type string",
    )
    return metadata.join(stats, "column_no", "left").drop("column_no").fillna(0)


def _profile_string_columns(cells: DataFrame) -> DataFrame:
    return (
        cells.groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def _profile_numeric_columns(cells: DataFrame) -> DataFrame:
    return (
        cells.groupBy("column_no", bitmap_bucket("value").alias("word"))
        .agg(
            F.count("*").alias("count"),
            count_distinct_in_bucket("value").alias("values"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("word").isNull(), F.col("count"))).alias("null_count"),
            F.sum("values").alias("distinct_count"),
            F.min("lowest").cast("string").alias("min_value"),
            F.max("highest").cast("string").alias("max_value"),
        )
    )


def _encode_as_string(field: StructField) -> Column:
    return F.col(field.name).cast("string")


def _encode_as_long(field: StructField) -> Column:
    value = F.col(field.name)
    match field.dataType:
        case TimestampType():
            return F.unix_micros(value)
        case DecimalType(scale=MONEY.scale):
            return to_cents(value)
        case IntegralType() | BooleanType():
            return value.cast("long")
    raise TypeError(
        f"can't profile {field.name} of type {field.dataType.simpleString()}"
    )


def _format_min_max(column_name: str) -> Column:
    """Format a min or max value as a string, decoding it first if it was encoded as a long."""
    encoded = F.col(column_name).try_cast("long")
    column_type = F.col("type")
    utc_timestamp = F.timestamp_add(
        "MICROSECOND", encoded, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return (
        F.when(column_type == "timestamp", _format_timestamp(utc_timestamp))
        .when(column_type == "decimal", from_cents(encoded).cast("string"))
        .when(column_type == "boolean", (encoded == 1).cast("string"))
        .otherwise(F.col(column_name))
    )


def _format_timestamp(timestamp: Column) -> Column:
    """Format with microsecond precision. Avoids ``date_format``, which uses the session time zone."""
    text = timestamp.cast("string")
    return F.concat(text.substr(1, 19), F.lit("."), F.rpad(text.substr(21, 6), 6, "0"))


def run_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every stored column to validate a load."""
    return profile_columns(_read_stored_tables(spark, data_dir))


def key_statistics(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and the max group size per column, shuffling once."""
    group_size = F.col("count")
    is_null = F.col("value").isNull()
    stats = (
        _unpivot_columns(keys, _list_columns(keys), _encode_as_string)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(group_size).alias("row_count"),
            F.sum(F.when(is_null, group_size)).alias("null_keys"),
            F.count("value").alias("distinct_keys"),
            F.max(F.when(~is_null, group_size)).alias("largest_group"),
        )
    )
    return _with_column_metadata(keys, stats).drop("type")


def approx_column_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct count of each column. Only fixed-size sketches are shuffled."""
    return union_all(
        df.agg(
            F.array(*map(_approx_distinct_stats, df.schema)).alias("columns")
        ).select(F.lit(name).alias("table_name"), F.inline("columns"))
        for name, df in tables.items()
    )


def _approx_distinct_stats(field: StructField) -> Column:
    # The sketch ignores empty strings, so append a suffix to every string.
    value = (
        F.concat(field.name, F.lit("."))
        if field.dataType == TEXT
        else _encode_as_long(field)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count(field.name).alias("non_null_count"),
        distinct_estimate(distinct_sketch(value), F.count(field.name)).alias(
            "distinct_estimate"
        ),
    )


def run_approx_column_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of all stored columns, for tables too large to profile exactly."""
    return approx_column_distinct(_read_stored_tables(spark, data_dir))


def most_frequent_keys(
    rows: DataFrame, key: str, limit: int | None = None
) -> DataFrame:
    """Rank keys from 1 by row count descending, then key ascending, with an optional limit."""
    counts = rows.groupBy(F.col(key).alias("key_id")).agg(
        F.count("*").alias("row_count")
    )
    sort_keys = [-F.col("row_count"), "key_id"]
    if limit is None:
        ranked = number_rows(counts, sort_keys, "position", computed_from=rows)
    else:
        position = F.row_number().over(Window.orderBy(*sort_keys))
        ranked = (
            counts.orderBy(*sort_keys).limit(limit).withColumn("position", position)
        )
    return ranked.select(F.col("position").cast("int"), "key_id", "row_count")


def top_keys(
    orders: DataFrame, lines: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Rank the most frequent customers and products, and all categories by product count."""
    rankings = {
        "customers_by_orders": most_frequent_keys(orders, "customer_id", limit),
        "products_by_lines": most_frequent_keys(lines, "product_id", limit),
        "categories_by_products": most_frequent_keys(products, "category_id"),
    }
    return union_all(
        df.select(F.lit(name).alias("list_name"), "*") for name, df in rankings.items()
    )


def run_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent customers, products and categories to detect data skew."""
    return top_keys(
        *read_tables(spark, data_dir, "sales_orders", "order_lines", "products")
    )


def approx_frequent_keys(rows: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Find all keys that account for at least ``share`` of the rows, without shuffling by key.

    The threshold is set 25% below ``share`` so that sketch error can't cause false negatives.
    """
    threshold = 0.75 * share
    max_keys = int(1 / threshold) + 1
    num_counters = max_keys * _COUNTERS_PER_KEY
    sketch = F.call_function(
        "approx_top_k", F.col(key), F.lit(max_keys), F.lit(num_counters)
    )
    return (
        rows.agg(F.count("*").alias("table_rows"), sketch.alias("keys"))
        .select("table_rows", F.inline("keys").alias("key_id", "count_estimate"))
        .filter(F.col("count_estimate") >= threshold * F.col("table_rows"))
        .select("key_id", "table_rows", "count_estimate")
    )


def run_approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that account for at least 1% of a table's rows, with estimated counts."""
    dataset = Dataset.open(spark, data_dir)
    return union_all(
        approx_frequent_keys(dataset[table], key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "*"
        )
        for table, key in MONITORED_KEYS
    )


def estimate_lookup_cost(df: DataFrame, key: str) -> DataFrame:
    """Compute the average number of rows and files matched by a point lookup on ``key``.

    Clustering helps when few rows are spread across many files. If a value matches many rows or
    the table has few files, a full scan is just as good. ``df`` must be read directly from files.
    """
    keys_with_file = df.select(key, F.input_file_name().alias("file"))
    counts_by_key = (
        keys_with_file.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files"))
    )
    return counts_by_key.agg(
        F.count("*").alias("distinct_keys"),
        F.avg("rows").alias("rows_per_lookup"),
        F.avg("files").alias("files_per_lookup"),
        F.lit(len(df.inputFiles())).alias("table_files"),
    )


def run_lookup_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lookup column's cost under the current layout, to decide when to cluster."""
    dataset = Dataset.open(spark, data_dir)
    return union_all(
        estimate_lookup_cost(dataset[table], key).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "*"
        )
        for table, layout in LOOKUP_LAYOUTS.items()
        if dataset.tables[table].folders
        for key in layout.columns
    )


def _read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    dataset = Dataset.open(spark, data_dir)
    return {table.name: dataset[table.name] for table in STORED_TABLES}
