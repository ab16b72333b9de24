"""Shared fixtures: one local Spark session, the test tables, and a row comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from innsure.sources.tables import SOURCE_TABLES, source_path


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="innsure-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("innsure-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_path(root, t)}')")
    return con.execute(sql).df()


def _cell(v) -> str:
    if v is None or v is pd.NaT:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        if v.is_integer():
            return str(int(v))
        return f"{v:.10g}"
    if isinstance(v, decimal.Decimal):
        return _cell(float(v))
    if isinstance(v, (bool,)):
        return str(v)
    if isinstance(v, (int,)):
        return str(v)
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(v).isoformat()
    try:
        if pd.isna(v):
            return "<null>"
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _cell(v.item())
    return str(v)


def normalized_rows(pdf: pd.DataFrame) -> list[tuple[str, ...]]:
    rows = [tuple(_cell(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same_rows(actual: DataFrame, expected: pd.DataFrame) -> None:
    """The Spark result equals the expected rows as a multiset, column by column in order."""
    got = actual.toPandas()
    assert list(got.columns) == [c.lower() for c in expected.columns], (list(got.columns), list(expected.columns))
    a, e = normalized_rows(got), normalized_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if a != e:
        diff = [(x, y) for x, y in zip(a, e) if x != y][:3]
        raise AssertionError(f"rows differ, first differences: {diff}")
