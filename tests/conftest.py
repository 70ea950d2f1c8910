"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the table sets sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from tests.hostile_tables import TableGenerator, write_tables
from vitalspark.plans.workspace import Workspace
from vitalspark.session import create_session


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), TableGenerator(seed=1).tables()
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))
