from __future__ import annotations

import os
from pathlib import Path

import pytest

from snagmill.plans.inputs import Inputs
from snagmill.session import build_session
from tests import rough_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def prepared(spark, small) -> Inputs:
    """Return the small dataset, cleaned once and shared by all tests that don't exercise cleaning."""
    return Inputs(spark, small).prepared()


@pytest.fixture(scope="session")
def rough(tiny, tmp_path_factory) -> str:
    return rough_tables.write(tiny, tmp_path_factory.mktemp("rough"))
