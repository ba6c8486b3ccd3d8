"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.sources import files

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads them back.

    This truncates the lineage and survives executor loss. Using Parquet also enables column
    pruning and row group skipping downstream, and gives the planner accurate size statistics.
    """
    return _write_to_scratch(rows)[0]


def materialize_with_count(
    rows: DataFrame, condition: Column | bool = True
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in a single Spark job."""
    return IterationCheckpointer().materialize(rows, condition)


class IterationCheckpointer:
    """Checkpoint each iteration of a loop, deleting the previous checkpoint after each write."""

    def __init__(self) -> None:
        self._folder: files.TemporaryFolder | None = None

    def materialize(
        self, rows: DataFrame, condition: Column | bool = True
    ) -> tuple[DataFrame, int]:
        """Checkpoint ``rows`` and count those matching ``condition`` in a single Spark job."""
        observation = Observation()
        materialized_df, folder = _write_to_scratch(
            rows.observe(observation, F.count_if(F.lit(condition)).alias("rows"))
        )
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized_df, observation.get["rows"]


def _write_to_scratch(rows: DataFrame) -> tuple[DataFrame, files.TemporaryFolder]:
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path), folder


def create_scratch_folder(spark: SparkSession) -> files.TemporaryFolder:
    """Create a shared folder, deleted when the enclosing ``scratch_scope`` or application exits."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    if scope := _current_scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized within the block on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield
