"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from sojourn.session import apply_recommended


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sojourn-test-")
    builder = (SparkSession.builder.master("local[4]").appName("sojourn-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", scratch + "/checkpoints")
               .config("spark.sojourn.workDir", scratch + "/tables"))
    session = apply_recommended(builder).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
