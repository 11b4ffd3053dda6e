"""Expressions over the nested profile attributes and their histograms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_value(attr: str | Column) -> Column:
    """First element of ``attr.value``.

    NULL when the struct is NULL, the array is NULL or empty, or the element
    itself is NULL. ``F.get`` returns NULL out of range where ``[0]`` would
    raise under ANSI mode.
    """
    col = F.col(attr) if isinstance(attr, str) else attr
    return F.get(col.getField("value"), 0)


def render_histogram(entries: str | Column, value: str = "value", count: str = "count") -> Column:
    """Render an array of ``struct(value, count)`` as ``value:count,value:count``.

    ``concat_ws`` skips a NULL value, so the NULL bucket renders as the bare
    count. Entries keep the array's order; callers sort them first.
    """
    arr = F.col(entries) if isinstance(entries, str) else entries
    return F.array_join(
        F.transform(arr, lambda e: F.concat_ws(":", e[value], e[count].cast("string"))), ","
    )
