"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from salesmart.session import local_session

TEST_DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app_name="salesmart-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(TEST_DATA_DIR / "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return str(TEST_DATA_DIR / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """Tables with NULLs, repeated rows and repeated keys."""
    return str(TEST_DATA_DIR / "odd")
