"""Recursive queries: start from an anchor and repeat a step until it produces no new rows.

Spark's ``WITH RECURSIVE`` only supports ``UNION ALL``, so it does not terminate on cycles, and it
keeps every level in its lineage. Here each level is written once to the shared scratch folder. The
step reads only the latest level. Earlier levels are scanned to deduplicate its output, but are not
shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.groups import first_per_group
from tillbook.operators.screening import (
    bloom_filters,
    composite_key_join_args,
    null_safe_semi_join,
)
from tillbook.sources.scratch import (
    materialize_with_count,
    create_scratch_folder,
    scratch_scope,
)

DEPTH = "depth"


def fixpoint(
    anchor: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    key: Sequence[str] | None = None,
    keep_repeats: bool = False,
    max_depth: int = 10_000,
) -> DataFrame:
    """Return ``anchor`` and all rows reachable through ``step``, each with a 0-based ``depth``.

    ``step`` maps a materialized DataFrame to rows with the anchor's columns. As with ``UNION``,
    previously visited rows are dropped using null-safe equality, so cycles terminate and ``depth``
    is the minimum number of steps. If ``key`` is given, rows are deduplicated on those columns, and
    ties within a level keep the row that sorts first. ``keep_repeats`` uses ``UNION ALL`` instead.

    Exceeding ``max_depth`` raises ``RecursionError`` rather than truncating the result.
    """
    if DEPTH in anchor.columns or key and keep_repeats:
        raise ValueError(f"the anchor can't have a column {DEPTH}, nor repeats a key")
    spark = anchor.sparkSession
    schema = anchor.schema.toNullable()
    key, scratch_path = list(key or anchor.columns), create_scratch_folder(spark).path
    non_key_cols = [column for column in anchor.columns if column not in key]

    def read_visited() -> DataFrame:
        return spark.read.schema(StructType([*schema]).add(DEPTH, "integer")).parquet(
            scratch_path
        )

    def write_level(df: DataFrame, level_path: str) -> int:
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(level_path)
        return observation.get["rows"]

    def write_new_rows(df: DataFrame, level_path: str) -> int:
        if keep_repeats:
            return write_level(df, level_path)
        deduplicated = (
            first_per_group(df, key, non_key_cols) if non_key_cols else df.distinct()
        )
        candidates, count = materialize_with_count(deduplicated)
        visited_join_args = composite_key_join_args(
            null_safe_semi_join(read_visited(), candidates, key), key
        )
        with bloom_filters(spark, count):
            return count and write_level(
                candidates.join(*visited_join_args, "left_anti"), level_path
            )

    for depth in range(max_depth + 2):
        with scratch_scope():
            previous_level_path = f"{scratch_path}/{DEPTH}={depth - 1}"
            df = (
                step(spark.read.schema(schema).parquet(previous_level_path))
                if depth
                else anchor
            )
            if not write_new_rows(
                df.select(*schema.names).to(schema), f"{scratch_path}/{DEPTH}={depth}"
            ):
                return read_visited()
    raise RecursionError(f"the step still finds rows after {max_depth} levels")
