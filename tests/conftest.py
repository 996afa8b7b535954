"""Shared fixtures: one local Spark session and DuckDB statements over the same Parquet.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable (required, no default).
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile
import time
import uuid

import duckdb
import pandas as pd
import pytest

from cinerank.session import NAMESPACE_CONF, build_session
from cinerank.sources.tables import SCHEMAS, table_path

# Python renders Spark timestamps in the process time zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    s = build_session(master="local[8]", shuffle_partitions=8, driver_memory="8g",
                      checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Every test session keeps its stores and stream state apart from other runs.
    s.conf.set(NAMESPACE_CONF, f"test-{uuid.uuid4().hex[:12]}")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Comparable form of a cell: floats rounded, instants as naive UTC text."""
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (int, str)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, _sorted([tuple(_norm(x) for x in r) for r in df.collect()])


def sql_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    cur = duck(data_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, _sorted([tuple(_norm(x) for x in r) for r in cur.fetchall()])


def assert_same_rows(got: list[tuple], exp: list[tuple]) -> None:
    assert len(got) == len(exp), (len(got), len(exp), got[:3], exp[:3])
    for g, e in zip(got, exp):
        assert g == e, (g, e)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    cols, got = spark_rows(df)
    exp_cols, exp = sql_rows(sql, data_dir)
    assert exp_cols == cols, (exp_cols, cols)
    assert_same_rows(got, exp)
