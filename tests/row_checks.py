"""Comparing rows, and running DuckDB SQL over the sources."""

from __future__ import annotations

import math
import os
from datetime import datetime

SOURCE_TABLES = (
    "customers",
    "purchase_orders",
    "geoloc",
    "products",
    "sellers",
    "category_translation",
    "order_items",
    "order_pymts",
    "order_reviews",
    "events",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over views of the sources in ``root``."""
    import duckdb

    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool, float)):
        return float(v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    def one(v):
        if v is None:
            return (1, "", 0)
        if isinstance(v, float):
            return (0, "float", float(f"{v:.6g}"))
        return (0, type(v).__name__, v)

    return tuple(one(v) for v in row)


def same_value(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        return math.isclose(x, float(y), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(float(x), y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same_rows(actual, expected, ordered: bool = False):
    """Row multisets equal; floats within a relative 1e-9."""
    a = norm_rows(actual)
    e = norm_rows(expected)
    if not ordered:
        a = sorted(a, key=sort_key)
        e = sorted(e, key=sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(same_value(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
