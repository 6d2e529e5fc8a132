"""Shared fixtures: one local session per test run and the folder of the test tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    from clickstack.session import local_session

    session = local_session(cores=8, extra={
        "spark.clickstack.asOf": "2026-12-15T12:00:00Z",
        "spark.clickstack.windowStart": "2026-12-01T00:00:00Z",
        "spark.clickstack.windowEnd": "2026-12-02T00:00:00Z",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")
