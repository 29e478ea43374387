"""Shared fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("user_behavior", "ad_clicks", "login_events", "market_events", "log_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventlens-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("eventlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """One text form per value, whichever engine produced it."""
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def canon(pdf: pd.DataFrame, float_cols=()) -> pd.DataFrame:
    """Order-free form of a result for comparison."""
    out = pd.DataFrame({
        c: [None if norm(v) is None else (round(float(v), 9) if c in float_cols else norm(v))
            for v in pdf[c].astype(object)]
        for c in pdf.columns})
    cols = list(out.columns)
    return out.sort_values(cols, na_position="last", kind="stable").reset_index(drop=True)


def assert_same_rows(result, sql: str, base_dir: str, float_cols=()) -> int:
    """The DataFrame holds exactly the rows (as a multiset) the SQL returns."""
    got = result.toPandas()
    want = duck(base_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    g, w = canon(got, float_cols), canon(want, float_cols)
    assert len(g) == len(w), (len(g), len(w))
    for c in g.columns:
        assert g[c].tolist() == w[c].tolist(), c
    return len(g)
