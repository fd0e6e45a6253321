"""Shared Spark session and test data locations."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = build_session(
        "local[4]",
        "tidemark-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
