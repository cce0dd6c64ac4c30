"""Row comparison between Spark results and DuckDB or hand-written expectations."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Row


def norm(value, digits: int = 9):
    """A comparable plain-Python form: structs become tuples, instants naive UTC, floats rounded
    to ``digits`` significant digits."""
    if isinstance(value, Row):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df, digits: int = 9):
    return sorted((norm(tuple(r), digits) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int = 9):
    return sorted((norm(tuple(r), digits) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(actual, expected, limit: int = 5):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    bad = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:limit]}"
