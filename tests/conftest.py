"""Shared Spark session and input folders for the tests.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import timezone

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="refinery-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("refinery-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the input tables of ``root`` as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in ("measurements", "doc_files", "questions"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, digits)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalise(v, digits) for v in value)
    return value


def bag(rows, digits: int = 6) -> list:
    """Rows as a sorted list of normalised tuples, for order-insensitive comparison."""
    return sorted((tuple(normalise(v, digits) for v in r) for r in rows), key=repr)
