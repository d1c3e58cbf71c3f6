"""Shared Spark session and test-data location.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="marketlens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("marketlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", work)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
