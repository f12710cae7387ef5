"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.support import LARGE_DATA_CONF, configured
from tests.tables import generate_edge_case_tables, write_tables
from tillwatch.schema import TABLE_TYPES
from tillwatch.session import build_session

# Each example runs several Spark jobs, so limit the example count and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    with configured(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_TYPES}
    )
