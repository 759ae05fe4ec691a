"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.operators.slicing import MIN_SLICE_ROWS_SETTING
from millrace.session import build_session
from tests.odd_logs import generate_edge_case_rows, write_logs

# Small enough to split a few hundred rows into many slices and Arrow batches.
SMALL_SLICE_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "5",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
# The tests run thousands of tiny queries, so per-query overhead dominates the runtime.
TINY_QUERY_SETTINGS = {
    "spark.broadcast.compress": "false",
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "4g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        **TINY_QUERY_SETTINGS,
        "spark.checkpoint.dir": str(work_dir / "scratch"),
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so test with an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
    }
    session = build_session("millrace tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def sliced(configure) -> None:
    """Lower the slice size so that even keys with few rows are treated as hot keys."""
    configure(SMALL_SLICE_SETTINGS)


@pytest.fixture(params=["whole", "sliced"])
def whole_and_sliced(request: pytest.FixtureRequest, configure) -> None:
    """Run a test both with and without hot-key slicing."""
    configure(SMALL_SLICE_SETTINGS if request.param == "sliced" else {})


@pytest.fixture
def jdbc_url(spark: SparkSession, tmp_path: Path) -> str:
    """Return the JDBC URL of an empty in-memory Derby database in the driver JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory of sample logs at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_logs(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))
