"""Comparison helpers for DataFrames and DuckDB results."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal


def _norm(v, places: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def normalized(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def assert_same_rows(spark_rows, duck_rows, places: int = 6) -> None:
    a, b = normalized(spark_rows, places), normalized(duck_rows, places)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=10 ** -places), (x, y)
            else:
                assert u == v, (x, y)
