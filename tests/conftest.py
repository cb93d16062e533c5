"""Shared fixtures: a local Spark session, DuckDB over the same tables, result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from podium.session import build_session

SOURCES = ["results", "athletes", "games", "cities", "sports", "competitions", "teams",
           "noc_regions", "late_entries", "hosts"]


def data_dir(name: str) -> str:
    """A folder of source tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("podium-tests", master="local[8]", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir":
                                   tempfile.mkdtemp(prefix="podium-test-warehouse-"),
                                   "spark.checkpoint.dir":
                                   tempfile.mkdtemp(prefix="podium-test-ckpt-")})
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every source table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), 9)
    return value


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    """Rows as tuples of comparable values, in a canonical order."""
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalise(actual), normalise(expected)
    if a != e:
        extra = [r for r in a if r not in e][:5]
        missing = [r for r in e if r not in a][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected; "
                             f"unexpected {extra}; missing {missing}")
