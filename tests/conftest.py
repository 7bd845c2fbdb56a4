from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.sessions import (
    LARGE_DATA_CONF,
    create_isolated_session,
    start_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    with start_session(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """Return a session configured to exercise the large-data code paths on small inputs."""
    return create_isolated_session(spark, LARGE_DATA_CONF)


@pytest.fixture(params=["spark", "large"])
def any_size(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the small-data and large-data code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample dataset at three scale factors: sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])
