"""Shared Spark session and helpers for the tests.

The folder holding the sf0.001 / sf0.01 / sf0.1 table folders comes from the
TEST_DATA_DIR environment variable; tests that need it fail clearly when it
is unset.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="peakline-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("peakline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="peakline-run-")
