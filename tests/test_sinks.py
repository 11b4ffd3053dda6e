"""Publishing round trips: rerun, empty rerun, retention and repair."""

from __future__ import annotations

import os
import uuid

from profilesmith.sinks import tables as T
from profilesmith.sinks.text import export_text


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_publish_rerun_and_empty(spark, scratch):
    table = _name("pub")
    loc = os.path.join(scratch, table)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    second = spark.createDataFrame([("c", 3)], "k string, v bigint")
    T.publish_partition(first, table, "2001-06-29", location=loc)
    T.publish_partition(first, table, "2001-06-30", location=loc)
    assert sorted(r["k"] for r in T.publish_partition(second, table, "2001-06-30", location=loc).collect()) == ["c"]
    assert T.registered_days(spark, table) == ["2001-06-29", "2001-06-30"]
    empty = second.limit(0)
    assert T.publish_partition(empty, table, "2001-06-30", location=loc).count() == 0
    counts = {r["dt"]: r["rows"] for r in T.partition_row_counts(spark, table).collect()}
    assert counts == {"2001-06-29": 2, "2001-06-30": 0}


def _retention_case(spark, table, location):
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    for day in ("2001-06-22", "2001-06-23", "2001-06-24"):
        T.publish_partition(df, table, day, location=location)
    T.publish_partition(df, table, "2001-06-30", location=location)
    T.expire_partition(spark, table, "2001-06-30")
    assert T.registered_days(spark, table) == ["2001-06-22", "2001-06-24", "2001-06-30"]
    T.publish_partition(df, table, "2001-07-01", location=location)
    T.expire_partition(spark, table, "2001-07-01")
    assert T.registered_days(spark, table) == ["2001-06-22", "2001-06-30", "2001-07-01"]


def test_retention_external(spark, scratch):
    table = _name("ret_ext")
    _retention_case(spark, table, os.path.join(scratch, table))


def test_retention_managed(spark):
    _retention_case(spark, _name("ret_managed"), None)


def test_recover_partitions_registers_folders(spark, scratch):
    table = _name("rep")
    loc = os.path.join(scratch, table)
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    for day in ("2001-06-28", "2001-06-29"):
        df.write.mode("overwrite").parquet(os.path.join(loc, f"dt={day}"))
    T.ensure_partitioned_table(spark, table, df.schema, location=loc)
    assert T.registered_days(spark, table) == []
    T.recover_partitions(spark, table)
    counts = {r["dt"]: r["rows"] for r in T.partition_row_counts(spark, table).collect()}
    assert counts == {"2001-06-28": 2, "2001-06-29": 2}


def test_text_export_keeps_field_positions(spark, scratch):
    df = spark.createDataFrame([("a", None, "x"), ("b", "y", None)], "k string, p string, q string")
    lines = sorted(r["line"] for r in export_text(df, os.path.join(scratch, "out")).collect())
    assert lines == ["a\t\tx", "b\ty\t"]


def test_overwrite_days_replaces_only_listed_days(spark, scratch):
    table = _name("days")
    loc = os.path.join(scratch, table)
    rows = spark.createDataFrame(
        [("a", "2001-06-28"), ("b", "2001-06-29"), ("c", "2001-06-30")], "k string, dt string"
    )
    T.ensure_partitioned_table(spark, table, rows.schema, location=loc)
    T.overwrite_days(rows, table)
    again = spark.createDataFrame([("z", "2001-06-29")], "k string, dt string")
    T.overwrite_days(again, table, days=["2001-06-29", "2001-06-30"])
    got = sorted((r["dt"], r["k"]) for r in spark.table(table).collect())
    assert got == [("2001-06-28", "a"), ("2001-06-29", "z")]
    assert T.registered_days(spark, table) == ["2001-06-28", "2001-06-29"]


def test_failed_overwrite_leaves_the_old_rows(spark, scratch):
    import pytest

    table = _name("kept")
    rows = spark.createDataFrame([("a", "2001-06-28"), ("b", "2001-06-29")], "k string, dt string")
    T.ensure_partitioned_table(spark, table, rows.schema, location=os.path.join(scratch, table))
    T.overwrite_days(rows, table)
    with pytest.raises(Exception, match="broken input"):
        T.overwrite_days(rows.selectExpr("string(raise_error('broken input')) k", "dt"), table, ["2001-06-28", "2001-06-29"])
    assert sorted(r["k"] for r in spark.table(table).collect()) == ["a", "b"]


def test_daily_runs_fail_before_publishing_when_an_input_lacks_the_day(spark, sf001):
    import pytest

    from profilesmith.plans import audience_jobs as A

    with pytest.raises(ValueError, match="inputs without rows"):
        A.audience_profile_daily(spark, sf001, "2025-12-20", table=_name("never"))
    with pytest.raises(ValueError, match="inputs without rows"):
        A.audience_input_check(spark, sf001, "2025-12-20")
