"""Shared fixtures: one local Spark session, source folders and a DuckDB helper.

The folder holding the source tables (sf0.001, sf0.01, sf0.1 and odd) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["car_sales", "csv_drops", "water_table", "gold_dim_branch", "gold_dim_dealer",
          "gold_dim_model", "gold_dim_date"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starkiln-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB over the source tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, datetime.date):
        return str(v)[:10]
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
    return v


def _sort_key(row):
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def rows(df: pd.DataFrame, ordered: bool = False) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False)]
    return out if ordered else sorted(out, key=_sort_key)


def _same_value(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got, ordered), rows(expected, ordered)
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(map(_same_value, x, y))]
    assert not bad, bad[:3]
