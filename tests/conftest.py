"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("harvest_reports", "station_hours", "station_lines", "station_roster", "credit_raw",
          "gazetteer", "rate_raw", "fx_quotes", "api_endpoints", "request_history",
          "api_responses", "log_events")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="lavoura-ckpt-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("lavoura-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.warehouse.dir", os.path.join(checkpoints, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(r) for r in values), key=lambda r: repr(tuple(_key(x) for x in r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The DataFrame holds the same rows as the DuckDB SQL, doubles to 1e-9."""
    ref = duck(folder).sql(sql)
    assert list(df.columns) == list(ref.columns)
    got = rows_of(df.collect())
    want = rows_of(ref.fetchall())
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(tuple(g), tuple(w))]
    assert not bad, bad[:3]
