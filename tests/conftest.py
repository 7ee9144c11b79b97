"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import math
import os
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF001 = os.path.join(DATA_ROOT, "sf0.001")
SF01 = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalized(rows):
    """Rows as sorted tuples of comparable values; order is not part of the result."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y), (x, y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)


@pytest.fixture(scope="session")
def duck_views():
    """A DuckDB connection per table folder with every table as a view of its name."""
    import duckdb

    cons = {}

    def connect(tables_dir: str):
        if tables_dir not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for f in sorted(os.listdir(tables_dir)):
                if f.endswith(".parquet"):
                    name = f[: -len(".parquet")]
                    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
            cons[tables_dir] = con
        return cons[tables_dir]

    yield connect
    for con in cons.values():
        con.close()
