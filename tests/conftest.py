"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ridelog.plans.layout import Layout, create_scratch_layout
from ridelog.session import build_session
from tests import samples

# Tests run many short jobs, for which the optimising JIT compiler costs more time than it saves.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create the shared Spark session. Its time zone observes daylight saving time, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "ridelog tests",
        {
            "spark.master": "local[*,2]",  # Retry a failed task once to mimic a cluster.
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def layout(spark) -> Layout:
    """Create an empty layout with an isolated database."""
    return create_scratch_layout(spark)


@pytest.fixture(scope="session")
def generated_data() -> Path:
    """Return the directory containing the generated datasets at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Create a data directory with the small set of edge-case rows from ``tests.samples``."""
    return samples.write_datasets(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Create a data directory with empty datasets."""
    return samples.write_datasets(tmp_path_factory.mktemp("empty"), empty=True)
