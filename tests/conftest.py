"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from lodestone.spark import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder that holds the sample tables", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="lodestone-test-checkpoints-")
    session = build_session("local[4]", 8, "lodestone-tests", {"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture()
def out_dir() -> str:
    return tempfile.mkdtemp(prefix="lodestone-test-out-")
