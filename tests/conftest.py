"""Shared fixtures: one local Spark session, DuckDB views over the same tables,
and a result comparison that ignores row order."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("base_songs", "supplement_songs", "lyrics_lookup", "search_pages", "song_requests")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("songlab-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="songlab-ckpt-"))
    session.conf.set("songlab.output.dir", tempfile.mkdtemp(prefix="songlab-out-"))
    yield session


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference:\n  spark:  {x!r}\n  duckdb: {y!r}"
