"""Shared fixtures: one local Spark session, the test-data folder, and a
DuckDB connection over the same tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from meterlens.session import build_session

TABLES = ("consommations_raw", "batiments", "meteo_raw", "tarifs_energie")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="meterlens-tests-")
    session = build_session(
        "meterlens-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(folder: str):
    """A DuckDB connection with the four tables of ``folder`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm_series(s: pd.Series) -> pd.Series:
    if s.dtype.kind == "M" or getattr(s.dtype, "tz", None) is not None:
        s = pd.to_datetime(s)
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.dt.strftime("%Y-%m-%d %H:%M:%S").where(s.notna(), None)
    if s.dtype == object:
        sample = s.dropna()
        if len(sample) and isinstance(sample.iloc[0], (dt.date, dt.datetime, pd.Timestamp)):
            t = pd.to_datetime(s)
            return t.dt.strftime("%Y-%m-%d %H:%M:%S").where(t.notna(), None)
    if s.dtype.kind in "iufb":
        return s.astype("float64")
    if str(s.dtype).startswith(("Int", "Float", "UInt")):
        return s.astype("float64")
    return s.astype(object).where(s.notna(), None)


def normalize(df: pd.DataFrame, key) -> pd.DataFrame:
    out = pd.DataFrame({c: _norm_series(df[c]) for c in df.columns})
    key = list(key) if key else list(out.columns)
    tmp = out.copy()
    for c in key:
        tmp[c] = tmp[c].map(lambda v: (1, "") if v is None or (isinstance(v, float) and np.isnan(v)) else (0, str(v) if not isinstance(v, float) else f"{v:.9e}"))
    order = tmp.sort_values(key).index
    return out.loc[order].reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key, rtol=1e-9, atol=1e-6):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = normalize(actual, key), normalize(expected, key)
    for c in a.columns:
        x, y = a[c], e[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xf, yf = x.astype("float64").to_numpy(), y.astype("float64").to_numpy()
            ok = np.isclose(xf, yf, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: first mismatch at row {int(np.argmin(ok))}: {xf[~ok][:5]} vs {yf[~ok][:5]}"
        else:
            xs = [None if v is None else str(v) for v in x]
            ys = [None if v is None else str(v) for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} mismatches, e.g. {xs[bad[0]]!r} vs {ys[bad[0]]!r}"
