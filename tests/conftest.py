"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from helpers import data_root
from keyflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g"}
    s = build_session("local[4]", app_name="keyflow-tests", conf=conf)
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyflow-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def tmp_tables(tmp_path):
    """A folder for small tables a test builds itself."""
    return str(tmp_path)
