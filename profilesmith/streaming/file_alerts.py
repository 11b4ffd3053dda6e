"""Alerts for log files that do not arrive in time.

Every file name seen so far is expected again on each later calendar day. A
day's file is due 48 hours after the day began; when the landing clock (the
latest ``landed_at``) passes that time without the file, one alert is raised.
When the file lands after all, the alert gains its landing time.

The stream keeps one small state row per file name with a timer on its next due
time, so an alert needs no further line of that file. Spark stores state and
timers with the progress of the stream: a restart neither loses nor repeats one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from profilesmith.config import LATE_AFTER_HOURS
from profilesmith.streaming.log_stream import _batch_table, _changes_handler, _start, latest_per_key, read_landing

# Files that had not landed when they were due, while the log went on.
MISSING_FILES_SQL = """
WITH files AS (
  SELECT file_name, CAST(dt AS DATE) AS day, min(landed_at) AS landed_at FROM interest_lines GROUP BY ALL
), clock AS (SELECT min(day) AS first, max(landed_at) AS now FROM files
), due AS (
  SELECT CAST(d AS DATE) AS day, CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 48 HOUR AS due_at
  FROM clock, unnest(generate_series(CAST(first AS TIMESTAMP), CAST(now AS TIMESTAMP), INTERVAL 1 DAY)) AS s(d)
), expected AS (
  SELECT DISTINCT f.file_name, d.day, d.due_at FROM due d JOIN files f ON f.day < d.day AND f.landed_at <= d.due_at
)
SELECT e.file_name, strftime(e.day, '%Y-%m-%d') AS dt, e.due_at, f.landed_at
FROM expected e JOIN clock c ON e.due_at < c.now LEFT JOIN files f USING (file_name, day)
WHERE f.landed_at IS NULL OR f.landed_at > e.due_at
"""

_DAY = 86_400_000_000
_ALERTS = "file_name string, dt string, due_at timestamp, landed_at timestamp"
_LANDINGS = "file_name string, day int, landed bigint, latest bigint"
_STATE = "expected_from int, judged_to int, days array<int>, landed array<bigint>, missing array<int>"


def _first_landings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per file and day of a batch of lines: first and last landing, so that few rows are shuffled."""
    for lines in batches:
        files = lines.groupby(["file_name", "day"], as_index=False)["landed"].agg(["min", "max"])
        yield files.rename(columns={"min": "landed", "max": "latest"})


def _judge(allowed: int):
    """State step of one file name; ``allowed`` is the time in microseconds from a day's start to its due time."""

    def step(key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        expected_from, judged_to, days, landed, missing = state.get if state.exists else (None, None, [], [], [])
        open_days, missing, alerts = dict(zip(days, landed)), set(missing), {}
        for part in parts:
            for day, at in zip(part["day"].tolist(), part["landed"].tolist()):
                # The file is expected from the first later day that was not yet due when it landed.
                start = max(day + 1, -((allowed - at) // _DAY))
                expected_from = start if expected_from is None else min(expected_from, start)
                if judged_to is None or day >= judged_to:
                    open_days[day] = min(at, open_days.get(day, at))
                elif day in missing:
                    alerts[day] = min(at, alerts.get(day, at))
        missing -= alerts.keys()
        # Days before this one were due before the clock.
        open_from = -((allowed - state.getCurrentWatermarkMs() * 1000) // _DAY)
        for day in range(max(expected_from, judged_to or expected_from), open_from):
            at = open_days.get(day)
            if at is None or at > day * _DAY + allowed:
                alerts[day] = at
                if at is None:
                    missing.add(day)
        open_from = max(open_from, judged_to or open_from)
        open_days = {day: at for day, at in open_days.items() if day >= open_from}
        state.update((expected_from, open_from, list(open_days), list(open_days.values()), sorted(missing)))
        state.setTimeoutTimestamp((max(expected_from, open_from) * _DAY + allowed) // 1000)
        utc = lambda micros: pd.to_datetime(pd.Series(micros, dtype="Int64"), unit="us", utc=True)
        yield pd.DataFrame(
            {
                "file_name": key[0],
                "dt": utc([day * _DAY for day in alerts]).dt.strftime("%Y-%m-%d"),
                "due_at": utc([day * _DAY + allowed for day in alerts]),
                "landed_at": utc(list(alerts.values())),
            }
        )

    return step


def start_missing_files(
    spark: SparkSession,
    landing: str,
    table: str,
    location: str,
    checkpoint: str,
    late_after_hours: int = LATE_AFTER_HOURS,
    disorder_ms: int = 0,
    compact_every: int | None = 20,
) -> StreamingQuery:
    """Record alerts for missing files in ``table``; read them with :func:`missing_files`.

    Landing exactly when due is in time. Lines whose ``dt`` is no date are
    ignored. Files are taken in the order of ``landed_at``; where they may reach
    the stream out of order, ``disorder_ms`` says by how much, and alerts wait as long.
    """
    lines = read_landing(spark, landing).select(
        "file_name",
        F.unix_date(F.try_to_date("dt", "yyyy-MM-dd")).alias("day"),
        F.unix_micros("landed_at").alias("landed"),
    )
    files = lines.dropna().mapInPandas(_first_landings, _LANDINGS)
    # Clock in whole milliseconds, rounded up. The extra one keeps files that land
    # in the very millisecond where the batch before them ended.
    clock = F.timestamp_millis(F.ceil(F.col("latest") / 1000) + 1)
    alerts = (
        files.withColumn("clock", clock)
        .withWatermark("clock", f"{disorder_ms + 1} milliseconds")
        .groupBy("file_name")
        .applyInPandasWithState(
            _judge(late_after_hours * 3_600_000_000), _ALERTS, _STATE, "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    _batch_table(spark, table, spark.createDataFrame([], _ALERTS), location)
    handler = _changes_handler(table, ["file_name", "dt"], compact_every)
    return _start(alerts, f"missing_files_{table}", checkpoint, handler)


def missing_files(spark: SparkSession, table: str) -> DataFrame:
    """Alerts so far: ``file_name, dt, due_at`` and ``landed_at``, NULL while the file is missing."""
    spark.catalog.refreshTable(table)  # the running stream may have folded its batches since
    return latest_per_key(spark.table(table), ["file_name", "dt"])
