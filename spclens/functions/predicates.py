"""Filter predicates: pattern lists, membership and look-back windows.

All are plain Column expressions, so Catalyst simplifies them (a `LIKE 'T%'`
becomes a starts-with test) and pushes them into the Parquet or JDBC scan.
A null input never passes a filter.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _or_all(conditions: list[Column]) -> Column:
    if not conditions:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conditions)


def like_any(col: Column, patterns: Iterable[str]) -> Column:
    """True when `col` matches any SQL LIKE pattern (`%` any run, `_` one character)."""
    return _or_all([col.like(p) for p in patterns])


def contains_any(col: Column, substrings: Iterable[str]) -> Column:
    """True when `col` contains any of the substrings (case-sensitive)."""
    return _or_all([col.contains(s) for s in substrings])


def in_list(col: Column, values: Iterable[object]) -> Column:
    """Exact membership."""
    return col.isin(list(values))


def ntz_literal(ts: datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def rolling_cutoff(as_of: datetime, days: int) -> datetime:
    """Start of a rolling window of `days` days ending at `as_of`."""
    return as_of - timedelta(days=days)


def calendar_cutoff(as_of: datetime, days: int) -> datetime:
    """Midnight `days` days before the day of `as_of`."""
    midnight = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    return midnight - timedelta(days=days)


def rolling_lookback(ts: Column, as_of: datetime, days: int = 30) -> Column:
    """Rows at or after `as_of` minus `days` days; there is no upper bound."""
    return ts >= ntz_literal(rolling_cutoff(as_of, days))


def calendar_lookback(ts: Column, as_of: datetime, days: int = 31) -> Column:
    """Rows from midnight `days` days before the day of `as_of`."""
    return ts >= ntz_literal(calendar_cutoff(as_of, days))
