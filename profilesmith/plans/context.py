"""Run parameters shared by the jobs: inputs, processing day and table locations."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesmith.functions.dates import day_range, parse_day, shift_day, yesterday
from profilesmith.session import AS_OF_CONF, workspace_path
from profilesmith.sources.tables import latest_common_day, read_input, snapshot

AUDIENCE_INPUTS = ("entity_device", "device_user", "user_profile")


def audience_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``entity_device, device_user, user_profile`` below ``root``."""
    ed, du, up = (read_input(spark, root, name) for name in AUDIENCE_INPUTS)
    return ed, du, up


def resolve_as_of(spark: SparkSession, root: str, as_of: str | None = None) -> str:
    """The processing day D of a run.

    In order: the explicit argument, the session setting ``profilesmith.as_of``,
    then the latest day present in all three identity snapshot tables, which
    is the newest day a complete audience can be built for. Both daily jobs
    share that day. Where these tables are absent, as beside a log that stands
    alone, it is yesterday.
    """
    if as_of:
        parse_day(as_of)
        return as_of
    configured = spark.conf.get(AS_OF_CONF, None)
    if configured:
        parse_day(configured)
        return configured
    try:
        day = latest_common_day(*audience_inputs(spark, root))
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        return yesterday()
    if day is None:
        raise ValueError(f"no day is present in all of {AUDIENCE_INPUTS} under {root}")
    return day


def require_day(frames: dict[str, DataFrame], day: str) -> None:
    """Fail when any input has no row for ``day``; one job reading at most one row per input."""
    probes = [snapshot(df, day).select(F.lit(name).alias("input")).limit(1) for name, df in frames.items()]
    present = {r["input"] for r in reduce(DataFrame.unionByName, probes).collect()}
    missing = [name for name in frames if name not in present]
    if missing:
        raise ValueError(f"inputs without rows for {day}: {', '.join(missing)}")


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of a published table below the shared folder."""
    return workspace_path(spark, "tables", table)


def input_marks(frames: list[DataFrame], root: str, days: list[str], lookback: int = 0) -> dict[str, str]:
    """Per day of ``days``: a short mark of the input that a job reads for it.

    The mark covers ``root`` and, for each input and each day from ``lookback``
    days before, the number of rows and the latest change of a file that holds
    them. It reads the ``dt`` column only. Inputs without file details, such as
    views, give no marks.
    """
    changed = F.unix_micros(F.max("_metadata.file_modification_time")).alias("changed")
    window = F.col("dt").between(shift_day(days[0], -lookback), days[-1])
    try:
        parts = [
            df.where(window).groupBy("dt").agg(F.lit(i).alias("input"), F.count("*").alias("rows"), changed)
            for i, df in enumerate(frames)
        ]
    except AnalysisException:
        return {}
    seen: dict[str, list[str]] = {}
    for row in sorted(tuple(r) for r in reduce(DataFrame.unionByName, parts).collect()):
        seen.setdefault(row[0], []).append(str(row))
    read = lambda day: [part for d in day_range(shift_day(day, -lookback), day) for part in seen.get(d, ())]
    return {day: hashlib.sha256("\n".join([root, *read(day)]).encode()).hexdigest()[:32] for day in days}
