from __future__ import annotations

import os
from pathlib import Path

import pytest

from lakeferry.session import build_session
from tests.awkward_lake import make_edge_case_tables
from tests.support import LARGE_LAKE_CONF, settings, write_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=8,
        settings={
            "spark.driver.memory": "4g",
            # With so few rows, the JVM's optimizing compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample lakes sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_lake(
        spark, tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    ).folder


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_lake(spark, tmp_path_factory.mktemp("empty")).folder


@pytest.fixture
def like_a_large_lake(spark):
    with settings(spark, LARGE_LAKE_CONF):
        yield


@pytest.fixture
def shop_database(spark, tmp_path):
    """Create an empty bronze-layer database under ``source`` in the test's temporary folder."""
    spark.sql(f"CREATE DATABASE shop_bronze LOCATION '{tmp_path}/source'")
    yield "shop_bronze"
    spark.sql("DROP DATABASE shop_bronze CASCADE")
