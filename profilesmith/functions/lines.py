"""Splitting of raw tab-separated interest log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_tabs(line: str | Column) -> Column:
    """Drop tab characters at the very end of the line (a final ``\\r`` stays)."""
    col = F.col(line) if isinstance(line, str) else line
    return F.rtrim(col, F.lit("\t"))


def line_fields(line: str | Column) -> Column:
    """Tab-separated fields of a line after its trailing tabs are removed.

    This matches a split that discards trailing empty fields: a line whose last
    field is empty loses that field and so no longer has nine.
    """
    return F.split(strip_trailing_tabs(line), "\t")
