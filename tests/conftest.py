"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from shopmetrics.session import build_session
from shopmetrics.sources.tables import RAW_SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shopmetrics-test-")
    session = build_session("local[8]", "shopmetrics-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g", "spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    yield con
    con.close()


def _norm(v):
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return list(v.tolist())
    if isinstance(v, tuple):
        return list(v)
    return v


def same_value(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (dt.date, pd.Timestamp)) or isinstance(b, (dt.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return str(a) == str(b)


def assert_frames_match(spark_df, expected_pdf, key: list[str] | None):
    """Compare a Spark result with an expected pandas frame: same columns, same rows by key."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected_pdf.columns), (list(got.columns), list(expected_pdf.columns))
    assert len(got) == len(expected_pdf), (len(got), len(expected_pdf))
    cols = list(got.columns)
    sort_cols = key or cols
    def rows(pdf):
        recs = [tuple(_norm(r[c]) for c in cols) for _, r in pdf.iterrows()]
        idx = [cols.index(c) for c in sort_cols]
        return sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))
    for g, e in zip(rows(got), rows(expected_pdf)):
        assert all(same_value(x, y) for x, y in zip(g, e)), (g, e)
