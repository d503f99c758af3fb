from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pingstats.schema import PING_SCHEMA


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pingstats-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", shared)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(shared)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str | None:
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else None


@pytest.fixture
def pings_of(spark):
    """Build a ping table from partial row dicts; unlisted columns are null."""

    def build(rows: list[dict]):
        names = PING_SCHEMA.fieldNames()
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], PING_SCHEMA)

    return build
