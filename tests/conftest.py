"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os

import pytest

from blotter.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app="blotter-tests")
    yield session
    session.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest table folder (sf0.001)."""
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    """The sf0.01 table folder."""
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


TABLES = ["incident_archive", "incident_snapshot", "geocode_responses", "zip_directory", "zip_polygons",
          "archive_headers"]


def duck_connection(data_dir: str):
    """A DuckDB connection with every table of ``data_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm_value(v, digits=None):
    import datetime as dt
    import math

    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if digits is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def normalized_rows(rows) -> list[tuple]:
    """Rows as tuples sorted on a rounded key, for order-insensitive comparison."""
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(tuple(_norm_value(v, 6) for v in r)))


def _same(a, b) -> bool:
    import math

    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_rows, columns=None):
    cols = columns or spark_df.columns
    got = normalized_rows([tuple(r[c] for c in cols) for r in spark_df.collect()])
    want = normalized_rows(duck_rows)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for a, b in zip(got, want):
        assert _same(a, b), f"{a} != {b}"
