"""Shared fixtures: one local Spark session, the test table folders and a DuckDB comparer."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from lacuna.session import build_session
from lacuna.sources.tables import RAW_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="lacuna-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="lacuna-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_over(folder: str):
    """A DuckDB connection with every raw table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_over(sf001)


@pytest.fixture(scope="session")
def odd_root() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    return duck_over(odd_root)


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object and {type(v) for v in df[c].dropna()} == {bool}:
            df[c] = df[c].map({True: 1.0, False: 0.0})  # flags with nulls, as DuckDB's are numbers too
        if df[c].dtype == object or "datetime" in str(df[c].dtype):
            df[c] = df[c].astype(str)
        else:
            df[c] = df[c].astype("float64").round(6)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def frames_equal(a: pd.DataFrame, b: pd.DataFrame) -> bool:
    if list(a.columns) != list(b.columns) or a.shape != b.shape:
        return False
    x, y = normalise(a), normalise(b)
    diff = (x != y) & ~(x.isna() & y.isna())
    return not diff.any().any()


@pytest.fixture
def same_as_sql(spark, duck):
    def check(result, sql: str) -> None:
        got = result.toPandas()
        want = duck.sql(sql).df()
        assert list(got.columns) == list(want.columns)
        assert frames_equal(got, want), f"\n{normalise(got).head()}\n{normalise(want).head()}"
    return check
