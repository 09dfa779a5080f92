"""Shared pytest fixtures."""

from __future__ import annotations

import pytest

from radlake.session import create_session
from radlake.sources.dataset import load
from radlake.sources.tables import Workspace
from tests.odd_rows import write_tables_with_edge_cases
from tests.support import data_dir, connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone far from UTC to catch time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-Xms4g -XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Mount the local filesystem under a ViewFS URI that only Spark can read.
        "spark.hadoop.fs.viewfs.mounttable.remote.link./local": "file:///",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace.create(spark)


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Return a directory containing the smallest test tables, each with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(data_dir("sf0.001"), tables_dir)
    return str(tables_dir)


@pytest.fixture
def duck(tables):
    """Yield a per-test DuckDB connection so that a database failure cannot affect other tests."""
    with connect_duckdb(tables) as connection:
        yield connection


@pytest.fixture(scope="session")
def rules(spark):
    return load(spark, data_dir("sf0.001"), "series_type_rules")
