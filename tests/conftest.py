from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from metrolens.session import local_session
from tests.sessions import create_stress_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = local_session("metrolens tests", cores=4)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    return create_stress_session(spark)


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample city datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])
