"""``dt``-partitioned catalog tables that are safe to rerun.

A day is published with ``INSERT OVERWRITE ... PARTITION (dt='D')``: only that
partition is replaced, every other partition stays as it is, an empty result
leaves the partition empty, and a rerun after a failed run leaves exactly one
copy. Retention drops partitions only after the new day is written.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from profilesmith.functions.dates import parse_day, shift_day

@contextmanager
def _session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


_IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")


def _table(name: str) -> str:
    if not _IDENT.fullmatch(name):
        raise ValueError(f"invalid table name {name!r}")
    return name


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_partitioned_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str | None = None,
    fmt: str = "parquet",
    partition: str = "dt",
) -> None:
    """Create ``table`` partitioned by ``dt`` if it does not exist.

    With ``location`` the table is external: dropping a partition keeps its files.
    """
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != partition
    )
    ddl = (
        f"CREATE TABLE IF NOT EXISTS {_table(table)} ({cols}, `{partition}` STRING) "
        f"USING {fmt} PARTITIONED BY (`{partition}`)"
    )
    if location:
        ddl += f" LOCATION '{_quote_path(location)}'"
    spark.sql(ddl)


def overwrite_partition(
    df: DataFrame, table: str, day: str, rebalance: bool = True, files: int | None = None
) -> None:
    """Replace partition ``dt = day`` of ``table`` with the rows of ``df``.

    Columns are matched by name. ``files`` fixes the number of output files
    with a repartition; otherwise ``rebalance`` lets adaptive execution size
    the files.
    """
    spark = df.sparkSession
    parse_day(day)
    cols = [c for c in spark.table(_table(table)).columns if c != "dt"]
    view = f"_publish_{uuid.uuid4().hex}"
    rows = df.select(*cols)
    if files:
        rows = rows.repartition(files)
    rows.createOrReplaceTempView(view)
    hint = "/*+ REBALANCE */ " if rebalance and not files else ""
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (dt = '{day}') SELECT {hint}* FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)


def publish_partition(
    df: DataFrame,
    table: str,
    day: str,
    location: str | None = None,
    fmt: str = "parquet",
    files: int | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Create the table if needed, replace partition ``day`` and return its rows.

    ``files`` fixes the number of files written. Rows that come evenly sized
    from a shuffle need no ``rebalance``, which would move them once more.
    """
    spark = df.sparkSession
    ensure_partitioned_table(spark, table, df.schema, location=location, fmt=fmt)
    overwrite_partition(df, table, day, rebalance, files)
    spark.catalog.refreshTable(table)
    return spark.table(table).where(F.col("dt") == day).drop("dt")


def write_day_folder(df: DataFrame, root: str, day: str, fmt: str = "orc", mode: str = "overwrite") -> str:
    """Write ``df`` straight to ``root/dt=day`` in ``fmt``; returns the folder.

    The folder is not registered anywhere: follow with :func:`add_partition`
    or :func:`recover_partitions` and refresh the table before reading it.
    """
    folder = f"{root.rstrip('/')}/dt={parse_day(day).isoformat()}"
    df.write.mode(mode).format(fmt).save(folder)
    return folder


def add_partition(spark: SparkSession, table: str, day: str, location: str | None = None) -> None:
    """Register partition ``day`` if absent."""
    parse_day(day)
    sql = f"ALTER TABLE {_table(table)} ADD IF NOT EXISTS PARTITION (dt = '{day}')"
    if location:
        sql += f" LOCATION '{_quote_path(location)}'"
    spark.sql(sql)


def drop_partition(spark: SparkSession, table: str, day: str) -> None:
    """Unregister partition ``day`` if present. Files of an external table are kept."""
    parse_day(day)
    spark.sql(f"ALTER TABLE {_table(table)} DROP IF EXISTS PARTITION (dt = '{day}')")


def expire_partition(spark: SparkSession, table: str, as_of: str, days: int = 7) -> str:
    """Retention: drop only the partition dated ``as_of - days``; returns that day.

    A skipped run therefore leaves an older partition behind, as intended.
    """
    old = shift_day(as_of, -days)
    drop_partition(spark, table, old)
    return old


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register every ``dt=`` folder found under the table's location."""
    spark.catalog.recoverPartitions(_table(table))


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(_table(table))


def registered_days(spark: SparkSession, table: str) -> list[str]:
    """Registered ``dt`` values of ``table`` (catalog metadata only)."""
    rows = spark.sql(f"SHOW PARTITIONS {_table(table)}").collect()
    days = []
    for row in rows:
        spec = dict(part.split("=", 1) for part in row[0].split("/"))
        days.append(spec["dt"])
    return sorted(days)


def partition_row_counts(spark: SparkSession, table: str) -> DataFrame:
    """``dt, rows`` for every registered partition, empty partitions included."""
    spark.catalog.refreshTable(table)
    days = spark.createDataFrame([(d,) for d in registered_days(spark, table)], "dt string")
    counts = spark.table(table).groupBy("dt").agg(F.count("*").alias("rows"))
    return days.join(counts, "dt", "left").select(
        "dt", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def replace_table(df: DataFrame, table: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Replace the whole table with ``df`` and return its rows read back."""
    spark = df.sparkSession
    df.write.mode("overwrite").format(fmt).option("path", location).saveAsTable(_table(table))
    spark.catalog.refreshTable(table)
    return spark.table(table)


def bucketed_table(df: DataFrame, table: str, location: str, by: list[str], buckets: int) -> DataFrame:
    """Write ``df`` as a new table bucketed by ``by`` and return its rows, which groupings by these columns need not shuffle."""
    spark = df.sparkSession
    df.write.bucketBy(buckets, *by).format("parquet").option("path", location).saveAsTable(_table(table))
    return spark.table(table)


def overwrite_days(df: DataFrame, table: str, days: list[str] | None = None, rebalance: bool = True) -> None:
    """Replace every ``dt`` partition present in ``df`` in one write.

    Dynamic partition overwrite touches only the days the rows carry. Days
    listed in ``days`` for which ``df`` has no rows are unregistered after the
    write, so a failed write leaves readers the old rows of every day. Rows of a
    single day in evenly sized files need no ``rebalance``, which would move them.
    """
    spark = df.sparkSession
    cols = spark.table(_table(table)).columns
    listed = [parse_day(d).isoformat() for d in sorted(set(days or ()) & set(registered_days(spark, table)))]
    before = _files_per_day(spark, table, listed)
    # Rebalancing on dt groups each day's rows into few files; adaptive
    # execution still splits a large day over several tasks. Dynamic mode is
    # set for this statement only: in static mode the same statement would
    # clear every partition of the table.
    view = f"_days_{uuid.uuid4().hex}"
    df.select(*cols).createOrReplaceTempView(view)
    names = ", ".join(f"`{c}`" for c in cols)
    hint = "/*+ REBALANCE(dt) */ " if rebalance else ""
    try:
        with _session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (dt) "
                f"SELECT {hint}{names} FROM {view}"
            )
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)
    after = _files_per_day(spark, table, listed)
    stale = [d for d in listed if after[d] == before[d]]
    if stale:
        specs = ", ".join(f"PARTITION (dt = '{d}')" for d in stale)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
        spark.catalog.refreshTable(table)


def _files_per_day(spark: SparkSession, table: str, days: list[str]) -> dict[str, set[str]]:
    """Data files of each listed day, from the file listing alone; every write gives its files new names."""
    files: dict[str, set[str]] = {d: set() for d in days}
    if days:
        spark.catalog.refreshTable(table)
        for path in spark.table(table).where(F.col("dt").isin(days)).inputFiles():
            files[path.rsplit("/dt=", 1)[1].split("/", 1)[0]].add(path)
    return files


def record_built(spark: SparkSession, table: str, day: str, mark: str) -> None:
    """Note in the table's properties that ``day`` is complete and which input (``mark``) it came from."""
    parse_day(day)
    spark.sql(f"ALTER TABLE {_table(table)} SET TBLPROPERTIES ('built.{day}' = '{mark}')")


def forget_built(spark: SparkSession, table: str, days: list[str]) -> None:
    """Withdraw the notes of :func:`record_built` before ``days`` are written again."""
    if days and table_exists(spark, table):
        keys = ", ".join(f"'built.{parse_day(d).isoformat()}'" for d in days)
        spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ({keys})")


def built_days(spark: SparkSession, table: str, marks: dict[str, str]) -> set[str]:
    """Days of ``marks`` that :func:`record_built` noted with the same mark."""
    if not marks or not table_exists(spark, table):
        return set()
    noted = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_table(table)}").collect()}
    return {day for day, mark in marks.items() if noted.get(f"built.{day}") == mark}
