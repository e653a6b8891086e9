"""Shared fixtures: one local Spark session per test run and the test-data folder."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from basketry.session import local_session

    shared = tmp_path_factory.mktemp("shared")
    session = local_session(
        4, 4,
        **{"spark.checkpoint.dir": str(shared), "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("wh"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")
