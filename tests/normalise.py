"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Row


def value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(value(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(value(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return f if math.isnan(f) else round(f, digits)
    return v


def rows(rs, digits: int = 9) -> list:
    out = [tuple(value(x, digits) for x in r) for r in rs]
    return sorted(out, key=repr)


def close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b
