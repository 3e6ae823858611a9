"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from airlake.session import build_session
from source_tables import data_root


@pytest.fixture(scope="session")
def spark():
    conf = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="airlake-test-")
    session = build_session("local[4]", "airlake-tests", shuffle_partitions=8, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")
