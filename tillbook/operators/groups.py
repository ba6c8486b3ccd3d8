"""Skew-resistant grouping, aggregation and join helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import get_shuffle_partitions
from tillbook.sources.literal import create_literal_df
from tillbook.sources.scratch import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
MergeableAggregate = tuple[Callable[[Column | str], Column], Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def count_rows(
    tables: Mapping[str, DataFrame],
    label_col: str = "table_name",
    name: str = "row_count",
) -> DataFrame:
    """Count the rows of each table, including empty ones, in a single stage."""
    spark = next(iter(tables.values())).sparkSession
    zeros = create_literal_df(
        spark, [(table, 0) for table in tables], f"{label_col} string, {name} int"
    )
    ones = [
        rows.select(F.lit(table), F.lit(1)).toDF(label_col, name)
        for table, rows in tables.items()
    ]
    return union_all([zeros, *ones]).groupBy(label_col).agg(F.sum(name).alias(name))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add group-level aggregates to every row, like an unordered window.

    A window would shuffle each group into one task. Instead, groups are salted by ``spread_by``, a
    column that varies within a group. Only one partial aggregate per salt is merged, and the totals
    are joined back on key and salt. Null keys form their own group.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    salted_keys = [*keys, "_salt"]
    group_window = Window.partitionBy(*keys)
    totals = (
        salted.groupBy(*salted_keys)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .select(
            *(F.col(key).alias(f"_of_{key}") for key in salted_keys),
            *(
                agg_fn(name).over(group_window).alias(name)
                for name, (agg_fn, _) in aggregates.items()
            ),
        )
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in salted_keys]
    return salted.join(totals, join_condition).select(*rows.columns, *aggregates)


def hide_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with their partitioning by ``keys`` hidden from the planner.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the partitioning. Wrapping the keys in a no-op expression
    restores those conditions at the cost of an extra shuffle.
    """
    return rows.withColumns({key: F.greatest(key, key) for key in keys})


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate grouped by ``keys``, letting AQE split skewed partitions."""
    return rows.join(hide_partitioning(aggregated, keys), list(keys), how)


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose keys appear in ``batch``.

    An outer or anti join from the batch would shuffle the whole table. A semi join lets Spark
    broadcast the batch's keys if they are small enough, in which case the table is only scanned.
    """
    return join_aggregate(table, batch.select(*keys).distinct(), keys, "left_semi")


def first_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row of each group by ``order``, with any additional group aggregates.

    Each map task shuffles only one row per group. ``order`` is ascending and should have no ties.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_first")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(first_row, *agg_exprs)
        .select(*keys, "_first.*", *aggregates)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], score_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return each group's rows ranked in the top ``n`` by descending ``score_col``, including ties.

    Ranks are computed over each group's top distinct scores, which Spark selects map-side, so
    neither a large group nor a large tie ends up in a single task.
    """
    rows = materialize(rows)
    score_window = Window.partitionBy(*keys).orderBy(F.desc(score_col))
    ranks = (
        rows.groupBy(*keys, score_col)
        .agg(F.count("*").alias("_peers"))
        .withColumn("_place", F.row_number().over(score_window))
        .filter(F.col("_place") <= n)
        .withColumn(rank_col, F.sum("_peers").over(score_window) - F.col("_peers") + 1)
        .filter(F.col(rank_col) <= n)
        .select(*keys, score_col, F.col(rank_col).cast("int"))
    )
    return join_aggregate(rows, ranks, [*keys, score_col])
