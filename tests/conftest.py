"""Shared fixtures: one local Spark session and the table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from docket.session import build_session

# Python workers import the package too, so they need the repository on their path.
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TESTS = os.path.join(ROOT, "tests")
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, TESTS, os.environ.get("PYTHONPATH", "")] if p)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="docket-tests-")
    session = build_session(master="local[4]", app_name="docket-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="docket-run-")
