"""Test data folders, and comparison of query results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os


def data_dir(name: str) -> str:
    """A folder of raw tables under the test data root (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{name}"


def norm(v):
    """Canonical, hashable form of a value for comparing result sets."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rowset(rows, cols) -> list:
    """Sorted list of normalised tuples of ``cols`` from Spark rows or dicts."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        out.append(tuple(norm(d[c]) for c in cols))
    return sorted(out, key=repr)


def assert_same(spark_df, expected: list[dict], cols=None):
    cols = cols or spark_df.columns
    got = rowset(spark_df.collect(), cols)
    want = rowset(expected, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
