"""Shared fixtures: one local session, the test table folders, and a DuckDB
connection with the raw tables registered as views under their own names."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from shelfwise.sources.tables import TABLES

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def tables_dir(name: str) -> str:
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def sf0001() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    try:
        import numpy as np
        if isinstance(v, np.ndarray):
            return tuple(_norm_value(float(x)) for x in v)
    except ImportError:
        pass
    return v


def normalized(rows) -> list:
    """Rows as sorted tuples with floats rounded and NaN as None."""
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected_rows, columns=None):
    got = [tuple(r) for r in (spark_df.select(*columns) if columns else spark_df).collect()]
    assert normalized(got) == normalized(expected_rows)
