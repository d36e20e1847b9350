"""Shared fixtures: one local Spark session and the test-data folders."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from manchete.session import configure


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("manchete-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="manchete-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """The smallest scale folder."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")
