"""Fixtures for the corpus tests."""

import pytest

from ridelog.operators.skew import BROADCAST_LIMIT_SETTING
from ridelog.session import settings
from tests.llm import corpus


@pytest.fixture(scope="session")
def awkward(spark):
    return corpus.make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpus.documents(spark, [])


@pytest.fixture(scope="session")
def tables(generated_data) -> str:
    return str(generated_data / "sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to exercise the code paths for large lookup tables."""
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
