"""Shared fixtures: one local Spark session and the table folders.

``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from lapak.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    root = tempfile.mkdtemp(prefix="lapak-test-")
    session = build_session("local[8]", 8, app="lapak-tests", checkpoint_dir=root)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sf001(request) -> str:
    """The sf0.01 tables, then the small odd copy (nulls, repeated rows and keys)."""
    folder = os.path.join(data_dir(), request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir().rstrip("/")), request.param)
    return folder


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")
