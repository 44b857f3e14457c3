"""Shared fixtures: one local session per test run, the test-data folder
from TEST_DATA_DIR, and a comparer of Spark results with DuckDB SQL."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from panelcast.session import build_session

TABLES = ("incident_feed", "feed_records", "feed_requests", "monthly_counts", "forecast_store")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="panelcast-test-", dir="/tmp")
    s = build_session("local[*]", app="panelcast-tests", shuffle_partitions=8, checkpoint_dir=work)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    try:
        return a == b or pd.Timestamp(a) == pd.Timestamp(b)
    except (TypeError, ValueError):
        return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9):
    """Same columns and the same multiset of rows (order ignored), floats
    compared with a tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)

    def rows(df):
        out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
        return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))

    for a, b in zip(rows(got), rows(expected)):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), (a, b)
