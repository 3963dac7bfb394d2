"""Order-free comparison of Spark rows with rows from DuckDB or a brute-force oracle."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of(seq) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in seq), key=key)


def assert_same_rows(actual, expected, label: str = ""):
    a, e = rows_of(actual), rows_of(expected)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}"
        )


def spark_rows(df):
    """Spark rows with timestamps as naive UTC (the session zone is UTC)."""
    return [tuple(r) for r in df.collect()]
