"""Helpers shared by the tests: source folders, DuckDB runs and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from spclens.sources.schemas import SCHEMAS


def data_dir(scale: str) -> str:
    """Folder of the test tables at one scale (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, source_dir: str) -> list[tuple]:
    """Run `sql` in DuckDB with every source registered as a view."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    """Rows as a multiset of normalised tuples (order-free, float-tolerant)."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, label: str = "") -> None:
    """Fail with a short diff when two row multisets differ."""
    a, e = normalized(actual), normalized(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(
        f"{label}: {sum(a.values())} rows vs {sum(e.values())} expected\n"
        f"missing (first 5): {missing}\nextra (first 5): {extra}"
    )
