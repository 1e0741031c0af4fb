"""Shared fixtures for the SparkSession and test data directories."""

import os
from pathlib import Path

import pytest

from tests import odd_shop
from tillstar.session import LOCAL_SETTINGS, build_session
from tillstar.sources.filesystem import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = LOCAL_SETTINGS | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_shop.write(tmp_path_factory.mktemp("odd"), odd_shop.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = {
        name: table.slice(0, 0) for name, table in odd_shop.tables().items()
    }
    return odd_shop.write(tmp_path_factory.mktemp("empty"), empty_tables)
