import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support.awkward import make_edge_case_shop
from tests.support.shops import make_example_shop, write_shop
from tillbook import build_session
from tillbook.operators.lookup import MAX_BROADCAST_BYTES_SETTING
from tillbook.operators.ordered import MIN_BLOCK_ROWS_SETTING
from tillbook.session import temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Build a session in a non-UTC time zone with DST, since results must not depend on either."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # On tables this small the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_blocks(spark) -> Iterator[None]:
    """Treat even small groups as hot keys to exercise the skew handling meant for large data."""
    with temporary_settings(spark, {MIN_BLOCK_ROWS_SETTING: "5"}):
        yield


@pytest.fixture
def fold_sizes(spark, monkeypatch) -> Iterator[list[int]]:
    """Record the input row count of each ``mapInPandas`` task."""
    dataframe_cls = type(spark.range(0))
    partition_sizes = []
    map_in_pandas = dataframe_cls.mapInPandas

    def map_in_pandas_spy(df, *args):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return map_in_pandas(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInPandas", map_in_pandas_spy)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield partition_sizes


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins by treating every lookup table as too large to broadcast."""
    settings = {
        MAX_BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), **make_edge_case_shop())


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("example"), **make_example_shop())


@pytest.fixture(params=["sample", "awkward"])
def any_dir(request) -> str:
    """Parametrize over the sample dataset and the edge-case dataset (with hot-key splitting)."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_blocks")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
