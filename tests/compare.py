"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v, places: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, round(v + 0.0, places))
    if isinstance(v, Decimal):
        return (3, round(float(v), places)) if places < 6 else (4, v.normalize() if v else Decimal(0))
    if isinstance(v, int):
        return (3, v)
    if isinstance(v, (dt.datetime, dt.date)):
        return (5, v.isoformat())
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return (7, tuple(_norm(x, places) for x in v))
    return (6, str(v))


def normalize(rows, places: int = 6):
    return sorted(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, places: int = 6):
    a, b = normalize(spark_rows, places), normalize(duck_rows, places)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
