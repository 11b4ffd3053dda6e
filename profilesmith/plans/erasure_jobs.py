"""Erasing users on request from every table that holds their data."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesmith.plans.context import table_location
from profilesmith.session import shared_dir, workspace_path
from profilesmith.sinks.tables import overwrite_days, overwrite_partition, table_exists

# Columns that name a user or a device; a raw log line names them in any of its fields.
ID_COLUMNS = ("user_pin", "pin", "device_id")
RAW_LINE = "line"
PROGRESS = "table_name string, dt string, rows_before bigint, rows_erased bigint, rows string, step string"


def row_ids(columns: list[str]) -> tuple[list[str], Column]:
    """The columns that decide whether a row is erased, and the array of ids they hold."""
    ids = [c for c in ID_COLUMNS if c in columns]
    found = F.array(*[F.col(c) for c in ids]).cast("array<string>")
    if RAW_LINE in columns:
        found = F.concat(found, F.split(RAW_LINE, "\t"))
        ids.append(RAW_LINE)
    if not ids:
        raise ValueError(f"none of {(*ID_COLUMNS, RAW_LINE)} is among the columns {columns}")
    return ids, found


def row_key(by: list[str]) -> Column:
    """32 bytes that stand for the values of the columns ``by``; NULL and text differ."""
    return F.unhex(F.sha2(F.to_json(F.struct(*by), {"ignoreNullFields": "false"}), 256))


def requested_rows(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct ``dt, _key`` of the rows in which a requested id equals one of theirs, surrounding spaces aside.

    Ids meet the requests beside a short key instead of their row, and texts
    longer than every requested id stay behind. NULL matches nothing.
    """
    by, ids = row_ids(rows.columns)
    wanted = requests.select(F.trim("user_pin").alias("_id")).where("_id <> ''").distinct()
    longest = wanted.agg(F.max(F.length("_id"))).first()[0] or 0
    own = F.array_distinct(F.transform(ids, lambda i: F.trim(i)))
    short = F.filter(own, lambda i: F.length(i).between(1, longest))
    found = rows.select("dt", row_key(by).alias("_key"), F.explode(short).alias("_id"))
    return found.join(wanted, "_id", "left_semi").select("dt", "_key").distinct()


def erase_users(spark: SparkSession, requests: DataFrame, tables: Mapping[str, str], run: str) -> DataFrame:
    """Rewrite ``dt``-partitioned catalog tables without the rows of the users in ``requests``.

    ``requests`` has a ``user_pin`` column. ``tables`` maps a name for the report
    to each catalog table. Only days with rows to erase are rewritten, from a
    copy of what stays, and all their other rows are kept, repeats included.

    ``run`` names the catalog table that records progress: what was counted,
    where the remaining rows of a table lie, and whether they have replaced the
    old ones. After a stop, call again with the same ``run``: tables that are
    finished stay untouched, half-replaced ones are replaced from their copy, so
    tables and report end as without the stop. No other job may write to these
    days until the run is finished.

    Returns ``table_name, dt, rows_before, rows_erased, rows_left`` for every day
    that the tables held.
    """
    if not table_exists(spark, run):
        columns = ", ".join(f"`{c}` {kind}" for c, kind in (part.split() for part in PROGRESS.split(", ")))
        spark.sql(f"CREATE TABLE {run} ({columns}) USING parquet LOCATION '{table_location(spark, run)}'")
    for name, table in tables.items():
        steps = {r["step"] for r in spark.table(run).where(F.col("table_name") == name).select("step").distinct().collect()}
        if "counted" not in steps:
            _stage(spark, requests, name, table, run)
        if "replaced" not in steps:
            _replace(spark, name, table, run)
            _record(spark.createDataFrame([(name, None, None, None, None, "replaced")], PROGRESS), run)
    counted = spark.table(run).where("step = 'counted'").where(F.col("table_name").isin(list(tables)))
    return counted.select("table_name", "dt", "rows_before", "rows_erased", (F.col("rows_before") - F.col("rows_erased")).alias("rows_left"))


def _record(rows: DataFrame, run: str) -> None:
    """Add to the progress record; one file, so a stop leaves all of these rows or none."""
    rows.coalesce(1).write.insertInto(run)
    rows.sparkSession.catalog.refreshTable(run)


def _stage(spark: SparkSession, requests: DataFrame, name: str, table: str, run: str) -> None:
    """Write what stays of the days with rows to erase to a new folder, and record it with the counts."""
    rows = spark.table(table)
    shared_dir(spark)
    matched = requested_rows(rows, requests).checkpoint()
    days = [r["dt"] for r in matched.select("dt").distinct().collect()]
    path = workspace_path(spark, "erasure", f"{run}-{name}-{uuid.uuid4().hex}")
    by, _ = row_ids(rows.columns)
    touched = rows.where(F.col("dt").isin(days)).withColumn("_key", row_key(by))
    touched.join(matched, ["dt", "_key"], "left_anti").select(*rows.columns).write.parquet(path)
    per_day = lambda df: {r["dt"]: r["count"] for r in df.groupBy("dt").count().collect()}  # one row per day
    before, left = per_day(rows), per_day(spark.read.schema(rows.schema).parquet(path))
    counts = [(name, day, n, n - left.get(day, 0) if day in days else 0, path, "counted") for day, n in before.items()]
    if counts:
        _record(spark.createDataFrame(counts, PROGRESS), run)


def _replace(spark: SparkSession, name: str, table: str, run: str) -> None:
    """Put the staged rows in the place of the days they come from."""
    touched = spark.table(run).where((F.col("table_name") == name) & (F.col("step") == "counted") & (F.col("rows_erased") > 0)).collect()
    if not touched:
        return
    rows = spark.read.schema(spark.table(table).schema).parquet(touched[0]["rows"])
    if any(r["rows_erased"] < r["rows_before"] for r in touched):
        overwrite_days(rows, table, rebalance=len(touched) > 1)
    for r in touched:
        if r["rows_erased"] == r["rows_before"]:
            overwrite_partition(rows.limit(0), table, r["dt"])
    spark.catalog.refreshTable(table)
