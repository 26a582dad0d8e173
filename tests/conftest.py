"""Shared fixtures: one local Spark session and the folder of test tables.

The tables folder (holding sf0.001, sf0.01 and sf0.1) comes from the TEST_DATA_DIR
environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from audience_lake.session import build_session


def data_dir() -> str:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return value


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="audience-lake-test-")
    session = build_session("audience-lake-tests", master="local[8]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": folder})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
