"""Ordered window functions over groups of any size.

Spark evaluates a window partition in one task, which is too slow for a product that accounts for a
third of the ledger, or for numbering a whole table. Such groups are range-partitioned into blocks
at sampled split points. Each block is its own window partition, and the state it needs from other
blocks (a sum, a count, a boundary row) is joined in from a summary with one row per block.

Rows are shuffled once, as for a regular window, and small groups are not split. Sampling only
affects load balancing; results are exact for any choice of split points.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.session import get_shuffle_partitions
from tillbook.sources.footers import may_exceed_row_count
from tillbook.sources.scratch import materialize_with_count

# Minimum target block size. A single task handles this many rows, so smaller blocks don't help.
MIN_BLOCK_ROWS_SETTING = "spark.tillbook.minBlockRows"
_DEFAULT_MIN_BLOCK_ROWS = 50_000
_MAX_BLOCK_ROWS = 50_000_000

# Caps the sample, the list of split points and the broadcast summary, regardless of input size.
MAX_BLOCKS = 50_000
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 20

BLOCK = "_block"
_POSITION = "_position"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and ordered by ``order``, with each row's block number in ``BLOCK``.

    ``hot`` is a predicate matching the groups that were split, or ``None`` if there are none.
    """

    blocked: DataFrame
    key: tuple[str, ...]
    order: tuple[Column | str, ...]
    hot: Column | None

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(BLOCK)

    def window(self, *extra_keys: Column) -> WindowSpec:
        """Return the window spec for a single block."""
        return Window.partitionBy(*self.key, BLOCK, *extra_keys).orderBy(*self.order)

    def add(self, **functions: "WindowFunction") -> "OrderedGroups":
        """Add a column per window function, as if it were evaluated over the whole group."""
        carry_functions = {
            f"_carried_{name}": function for name, function in functions.items()
        }
        if self.hot is None:
            df = self.blocked.withColumns(dict.fromkeys(carry_functions, F.lit(None)))
        else:
            df = self.with_block_values(self._carries(carry_functions))
        result_cols = {
            name: function.evaluate(self, F.col(f"_carried_{name}"))
            for name, function in functions.items()
        }
        return replace(self, blocked=df.withColumns(result_cols).drop(*carry_functions))

    def with_block_values(self, block_values: DataFrame) -> DataFrame:
        """Left join a DataFrame with one row per block of the hot groups; other rows get nulls."""
        aliases = {column: f"_of_{column}" for column in (*self.key, BLOCK)}
        join_condition = [
            F.col(left).eqNullSafe(F.col(right)) for left, right in aliases.items()
        ]
        # Each split point adds at most three blocks, so MAX_BLOCKS bounds the broadcast size.
        broadcast_df = F.broadcast(block_values.withColumnsRenamed(aliases))
        return self.blocked.join(broadcast_df, join_condition, "left").drop(
            *aliases.values()
        )

    def _carries(self, functions: dict[str, "WindowFunction"]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summary_window = Window.partitionBy(*self.key).orderBy(BLOCK)
        return (
            self.blocked.filter(self.hot)
            .groupBy(*self.key, BLOCK)
            .agg(
                *(fn.summarize(sort_key).alias(name) for name, fn in functions.items())
            )
            .withColumns(
                {
                    name: fn.carry(F.col(name), summary_window)
                    for name, fn in functions.items()
                }
            )
        )


def ordered_groups(
    df: DataFrame,
    key: str | None,
    order: Sequence[Column | str],
    computed_from: DataFrame | None = None,
    min_block_rows: int = _DEFAULT_MIN_BLOCK_ROWS,
) -> OrderedGroups:
    """Prepare ``df`` for window functions by ``key`` (``None``: all rows) in ascending ``order``.

    ``df`` is counted, sampled and read again, so it should be materialized. If it comes from joins
    or aggregations, pass a materialized table with at least as many rows as ``computed_from``.
    Unless that table fits in one block, ``df`` is then materialized and counted in a single pass.
    """
    spark = df.sparkSession
    keys = (key,) if key else ()
    row_count = 0
    if computed_from is None:
        row_count = df.count()
    elif may_exceed_row_count(computed_from, get_min_block_rows(spark, min_block_rows)):
        df, row_count = materialize_with_count(df)
    block_rows = _target_block_rows(spark, row_count, min_block_rows)
    if row_count > block_rows:
        keyed_df = df.withColumn(_POSITION, _as_struct([*keys, *order]))
        if split_points := _sample_split_points(keyed_df, key, block_rows):
            is_hot = _null_safe_isin(key, set(split_points)) if key else F.lit(True)
            keyed_df = keyed_df.withColumn(_POSITION, F.when(is_hot, F.col(_POSITION)))
            blocked = _with_block(
                keyed_df,
                [point for points in split_points.values() for point in points],
            )
            return OrderedGroups(blocked.drop(_POSITION), keys, tuple(order), is_hot)
    return OrderedGroups(df.withColumn(BLOCK, F.lit(0)), keys, tuple(order), None)


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str = "id",
    after: int = 0,
    computed_from: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive row numbers starting at ``after + 1``. ``order`` must have no ties."""
    numbered = (
        ordered_groups(df, None, order, computed_from).add(_number=RowNumber()).rows
    )
    return numbered.withColumn(output_col, F.col("_number") + after).drop("_number")


def find_hot_keys(df: DataFrame, key: str, num_partitions: int) -> list:
    """Return non-null keys exceeding both ``1 / num_partitions`` of the rows and a minimum block."""
    min_block_rows = get_min_block_rows(df.sparkSession)
    if (row_count := df.count()) <= min_block_rows:
        return []
    key_counts = df.filter(F.isnotnull(key)).groupBy(key).count()
    hot_keys = key_counts.filter(
        F.col("count") > max(row_count // num_partitions, min_block_rows)
    )
    return sorted(value for value, _ in hot_keys.collect())


def get_min_block_rows(
    spark: SparkSession, default: int = _DEFAULT_MIN_BLOCK_ROWS
) -> int:
    """Return the row count above which a key may be split. Session config overrides ``default``."""
    return int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(default)))


class WindowFunction(Protocol):
    """A window function that can be evaluated block by block."""

    def summarize(self, sort_key: Column) -> Column:
        """Return the aggregate that summarizes a block for the other blocks in its group."""

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a block's carry-in value from the summaries of the other blocks in its group."""

    def evaluate(self, groups: OrderedGroups, carry_in: Column) -> Column:
        """Compute a row's final value. ``carry_in`` is null if there is nothing to carry over."""


class _AdditiveWindowFunction:
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True)
class RunningSum(_AdditiveWindowFunction):
    """Cumulative sum of a non-null ``value``, including the current row."""

    value: Column | str

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def evaluate(self, groups: OrderedGroups, carry_in: Column) -> Column:
        running_window = groups.window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(self.value).over(running_window) + F.coalesce(carry_in, F.lit(0))


class RowNumber(_AdditiveWindowFunction):
    """1-based row number within the group, as a long."""

    def summarize(self, sort_key: Column) -> Column:
        return F.count("*")

    def evaluate(self, groups: OrderedGroups, carry_in: Column) -> Column:
        return F.row_number().over(groups.window()).cast("long") + F.coalesce(
            carry_in, F.lit(0)
        )


@dataclass(frozen=True)
class Rank(RowNumber):
    """Rank within the group (1 plus the number of rows that sort strictly earlier), as a long.

    A heavily tied value becomes a split point and so gets its own odd-numbered block. Those rows
    can be ranked independently, so they are partitioned by ``row_id``, a unique column.
    """

    row_id: str

    def evaluate(self, groups: OrderedGroups, carry_in: Column) -> Column:
        tie_salt = F.when(F.col(BLOCK) % 2 == 1, F.col(self.row_id))
        rank = F.rank().over(groups.window(tie_salt))
        return rank.cast("long") + F.coalesce(carry_in, F.lit(0))


@dataclass(frozen=True)
class Lag:
    """``value`` from the previous row, or null for a group's first row."""

    value: Column | str

    def summarize(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lag(summary).over(summary_window)

    def evaluate(self, groups: OrderedGroups, carry_in: Column) -> Column:
        block_window = groups.window()
        return F.when(F.lag(BLOCK).over(block_window).isNull(), carry_in).otherwise(
            F.lag(self.value).over(block_window)
        )


@dataclass(frozen=True)
class Lead:
    """``value`` from the next row, or null for a group's last row."""

    value: Column | str

    def summarize(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary).over(summary_window)

    def evaluate(self, groups: OrderedGroups, carry_in: Column) -> Column:
        block_window = groups.window()
        return F.when(F.lead(BLOCK).over(block_window).isNull(), carry_in).otherwise(
            F.lead(self.value).over(block_window)
        )


def _target_block_rows(spark: SparkSession, row_count: int, min_block_rows: int) -> int:
    """Choose a block size that gives a few blocks per shuffle partition, within the size limits."""
    min_rows = get_min_block_rows(spark, min_block_rows)
    balanced_rows = row_count // (_BLOCKS_PER_PARTITION * get_shuffle_partitions(spark))
    return max(min(balanced_rows, _MAX_BLOCK_ROWS), min_rows, row_count // MAX_BLOCKS)


def _as_struct(columns: Sequence[Column | str]) -> Column:
    fields = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    return F.struct(
        *(field.alias(f"part_{index}") for index, field in enumerate(fields))
    )


def _sample_split_points(
    keyed_df: DataFrame, key: str | None, block_rows: int
) -> dict[object, list[str]]:
    """Return sorted, JSON-encoded split points by key for each group larger than a block."""
    step = min(_SAMPLES_PER_BLOCK, block_rows)
    sorted_samples = F.sort_array(F.collect_list(_POSITION))
    split_points = F.filter(sorted_samples, lambda _, index: index % step == step - 1)
    hot_groups = (
        keyed_df.sample(fraction=step / block_rows, seed=0)
        .groupBy((F.col(key) if key else F.lit("all")).alias("key"))
        .agg(
            F.transform(
                split_points, lambda point: F.to_json(point, _JSON_TIMESTAMP_OPTIONS)
            ).alias("cuts")
        )
        .filter(F.size("cuts") > 0)
        .collect()
    )
    hot_groups.sort(key=lambda group: (group.key is not None, group.key))
    return {group.key: list(dict.fromkeys(group.cuts)) for group in hot_groups}


def _null_safe_isin(key: str, values: set[object]) -> Column:
    in_values = F.col(key).isin(sorted(values - {None}))
    return in_values | F.col(key).isNull() if None in values else in_values


def _with_block(keyed_df: DataFrame, split_points: list[str]) -> DataFrame:
    """Assign block 2n to a row past n split points, or 2n + 1 if it equals the next split point.

    A binary search builds the block number bit by bit, with one projection per step so that Spark
    can use codegen. Rows with a null sort key go to block 0.
    """
    array_type = ArrayType(keyed_df.schema[_POSITION].dataType)
    sort_key = F.col(_POSITION)

    def get_split_point(candidates: list[str]) -> Column:
        array_literal = F.from_json(
            F.lit(f"[{','.join(candidates)}]"), array_type, _JSON_TIMESTAMP_OPTIONS
        )
        return F.get(array_literal, F.col(BLOCK))

    def append_bit(df: DataFrame, is_set: Column) -> DataFrame:
        bit = F.when(is_set, 1).otherwise(0)
        return df.withColumn(BLOCK, F.shiftleft(BLOCK, 1).bitwiseOR(bit))

    df = keyed_df.withColumn(BLOCK, F.lit(0))
    for exponent in reversed(range(len(split_points).bit_length())):
        midpoints = split_points[2**exponent - 1 :: 2 ** (exponent + 1)]
        df = append_bit(df, sort_key > get_split_point(midpoints))
    return append_bit(df, sort_key == get_split_point(split_points))
