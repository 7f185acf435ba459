"""Shared fixtures: a session-scoped local SparkSession, and an empty warehouse and landing zone per test."""

import io
import threading
from collections.abc import Iterator
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ordermill.session import build_session
from ordermill.sources import scratch
from ordermill.sources.landing import LandingZone
from ordermill.sources.warehouse import Warehouse

TEST_SPARK_CONF = {
    "spark.default.parallelism": "4",
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark) -> LandingZone:
    return LandingZone(spark, scratch.new_path(spark, "landing"))


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the formatted query plan of every DataFrame written during the test."""
    plans = []
    lock = threading.Lock()
    dataframe_class = type(spark.range(0))
    original_write = dataframe_class.write.fget

    def capture_plan(df: DataFrame) -> DataFrameWriter:
        with lock, redirect_stdout(io.StringIO()) as stdout:
            df.explain("formatted")
        plans.append(stdout.getvalue())
        return original_write(df)

    monkeypatch.setattr(dataframe_class, "write", property(capture_plan))
    return plans
