"""Shared fixtures: one local Spark session and the folders of input tables.

``TEST_DATA_DIR`` names the folder that holds the sample folders ``sf0.001``,
``sf0.01`` and ``sf0.1`` (and ``odd``, a small copy with nulls, repeated rows and
repeated keys). It has no default: the tests need real input tables.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).parent))


def _data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillsight-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("tillsight-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(_data_root() / "odd")
