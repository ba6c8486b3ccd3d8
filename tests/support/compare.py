"""Helpers for collecting Spark results and comparing them with DuckDB query results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from math import sqrt
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tests.support.shops import Record


def collect_records(df: DataFrame) -> list[Record]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in Spark's output order, optionally selecting ``columns``."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Count the occurrences of each row, for order-insensitive comparison."""
    return Counter(
        collect_tuples(rows, *columns) if isinstance(rows, DataFrame) else rows
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as db:
        for table_path in Path(data_dir).glob("*.parquet"):
            db.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return db.sql(sql).to_arrow_table()


def sql_tuples(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, sql))


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match the SQL result, plus row order if ``ordered``."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    collection = list if ordered else Counter
    assert collection(_to_tuples(actual)) == collection(_to_tuples(expected))


def assert_binomial_count(observed: int, trials: int, probability: float) -> None:
    """Assert that a binomial count is within five standard deviations of its expected value."""
    stddev = sqrt(trials * probability * (1 - probability))
    assert abs(observed - trials * probability) <= 5 * stddev


def assert_uniform(values: Iterable[object], outcomes: Iterable[object]) -> None:
    counts, outcomes = Counter(values), set(outcomes)
    assert set(counts) == outcomes
    for count in counts.values():
        assert_binomial_count(count, counts.total(), 1 / len(outcomes))


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan. After ``collect``, it includes AQE optimizations."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Count shuffle records written by an already collected DataFrame, excluding subqueries."""
    shuffles = (node for node in _executed_nodes(df) if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def count_join_tasks(df: DataFrame, join_key: str) -> list[int]:
    """Return the task count of each join whose first left key is ``join_key``.

    The DataFrame must already have been collected.
    """
    return [
        node.outputPartitioning().numPartitions()
        for node in _executed_nodes(df)
        if node.nodeName().endswith("Join")
        and node.leftKeys().head().toString().startswith(f"{join_key}#")
    ]


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def _executed_nodes(df: DataFrame) -> Iterator[JavaObject]:
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        yield (node := stack.pop())
        children = [node.children().apply(n) for n in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("tz=")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return list(zip(*columns))
