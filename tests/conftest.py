"""Shared fixtures: one local Spark session, the test-data folders and a row comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from rxrecon.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="rxrecon-test-ckpt-")
    session = build_session(
        "local[4]",
        app_name="rxrecon-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt},
    )
    session.sparkContext.setCheckpointDir(ckpt)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def _norm(value):
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict(recursive=False).values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual_rows, expected_rows, rel=1e-9):
    """Compare two multisets of rows, floats to a relative tolerance, nested values in order."""
    actual = sorted((_norm(r) for r in actual_rows), key=_sort_key)
    expected = sorted((_norm(r) for r in expected_rows), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    for a, e in zip(actual, expected):
        assert _close(a, e, rel), f"{a} != {e}"


def duckdb_rows(base_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("pharmacy_list", "claim_events", "revert_events", "feed_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{base_dir}/{name}.parquet'")
    return con.execute(sql).fetchall()
