"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, duck_rows, duck_columns, limit_report: int = 5) -> None:
    got_cols = spark_df.columns
    assert got_cols == list(duck_columns), f"columns differ: {got_cols} vs {list(duck_columns)}"
    got = normalise(spark_df.collect())
    want = normalise(duck_rows)
    if got == want:
        return
    extra = [r for r in got if r not in set(want)][:limit_report]
    missing = [r for r in want if r not in set(got)][:limit_report]
    raise AssertionError(
        f"{len(got)} rows vs {len(want)} expected\nonly in Spark: {extra}\nonly in SQL: {missing}")
