"""Processing-date helpers. Days are ``yyyy-MM-dd`` strings, as in the ``dt`` columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(day: str) -> _dt.date:
    """Parse a strict ISO day; ``2001-02-30`` or ``2001-2-3`` raise ``ValueError``."""
    if not isinstance(day, str) or len(day) != 10:
        raise ValueError(f"expected a yyyy-MM-dd day, got {day!r}")
    return _dt.date.fromisoformat(day)


def yesterday() -> str:
    """The calendar day before today."""
    return (_dt.date.today() - _dt.timedelta(days=1)).isoformat()


def shift_day(day: str, days: int) -> str:
    """The day ``days`` calendar days after ``day`` (negative for earlier)."""
    return (parse_day(day) + _dt.timedelta(days=days)).isoformat()


def day_range(first: str, last: str) -> list[str]:
    """Every day from ``first`` to ``last``, both included."""
    start, end = parse_day(first), parse_day(last)
    if end < start:
        raise ValueError(f"empty range {first}..{last}")
    return [(start + _dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def compact_day(day: str) -> str:
    """``yyyyMMdd`` form of a day, valid inside a table identifier."""
    return parse_day(day).strftime("%Y%m%d")


def in_window(as_of: str, lookback: int, dt: str = "dt") -> Column:
    """``dt`` between ``as_of - lookback`` and ``as_of``, both ends included.

    Written as a string range on the partition column so it reaches the scan
    as a pushed filter (or prunes ``dt=`` directories).
    """
    return F.col(dt).between(shift_day(as_of, -lookback), as_of)
