"""Shared fixtures: one local session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerline.session import build_session
from table_helpers import data_root

def sf_dir(scale: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "ledgerline-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    return sf_dir("0.01")
