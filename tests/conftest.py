"""Shared fixtures: one local Spark session, test-data folders and DuckDB views."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from kirana.schemas import TABLES
from kirana.session import RECOMMENDED_CONF


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = SparkSession.builder.master("local[*]").appName("kirana-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
