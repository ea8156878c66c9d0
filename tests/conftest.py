"""Shared fixtures: one local Spark session, data folders from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlens.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="marketlens-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="marketlens-test-", dir="/tmp")
