"""Shared fixtures: one local Spark session, test-data folders, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from feedkeeper.session import build_session


def data_dir(name: str) -> str:
    """A folder of feed tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", **{"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except Exception:
            return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x.asDict(recursive=True) if hasattr(x, "asDict") else x) for x in r))
    return out


def duckdb_rows(sql: str, base: str, columns: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("order_lines", "order_files", "job_runs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    rows = rel.fetchall()
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def assert_same_rows(got: list[tuple], want: list[tuple], context: str = "") -> None:
    g = sorted(got, key=_sort_key)
    w = sorted(want, key=_sort_key)
    assert len(g) == len(w), f"{context}: {len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b), f"{context}: row {a} != expected {b}"
