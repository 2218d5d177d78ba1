"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from ranscope.session import build_session
    shared = str(tmp_path_factory.mktemp("shared"))
    session = build_session("local[*]", shuffle_partitions=8, checkpoint_dir=shared,
                            app_name="ranscope-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
