"""Shared fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os

import pytest

from mdrecon.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return DATA_ROOT


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{DATA_ROOT}/odd"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
