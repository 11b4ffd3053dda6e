"""Snapshot tables: one row set per ``dt`` day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesmith.functions.dates import parse_day

CATALOG_PREFIX = "catalog:"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` below ``root``.

    ``root`` is either a folder holding ``name.parquet`` (a file or a
    ``dt=``-partitioned directory) or ``catalog:<database>`` for catalog tables.
    """
    if root.startswith(CATALOG_PREFIX):
        database = root[len(CATALOG_PREFIX):]
        return spark.table(f"{database}.{name}" if database else name)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def snapshot(df: DataFrame, as_of: str, dt: str = "dt") -> DataFrame:
    """Rows of day ``as_of`` only, with no fallback to an earlier day.

    The literal comparison is pushed into the scan (or prunes partitions).
    """
    parse_day(as_of)
    return df.where(F.col(dt) == F.lit(as_of))


def _common_days(frames, dt: str) -> DataFrame | None:
    days = None
    for df in frames:
        d = df.select(dt).where(F.col(dt).isNotNull()).distinct()
        days = d if days is None else days.join(d, dt)
    return days


def earliest_common_day(*frames: DataFrame, dt: str = "dt") -> str | None:
    """The earliest ``dt`` present in every frame, or None."""
    days = _common_days(frames, dt)
    row = days.agg(F.min(dt).alias("d")).first() if days is not None else None
    return row["d"] if row else None


def latest_common_day(*frames: DataFrame, dt: str = "dt") -> str | None:
    """The latest ``dt`` present in every frame, or None.

    Each frame contributes its distinct days only, so this reads the ``dt``
    column (or the partition listing) and ships a few hundred strings at most.
    """
    days = _common_days(frames, dt)
    row = days.agg(F.max(dt).alias("d")).first() if days is not None else None
    return row["d"] if row else None
