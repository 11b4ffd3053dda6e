"""Text-folder input, ORC day folders, and the shape of the two core plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import spark_rows
from profilesmith.functions.dates import yesterday
from profilesmith.operators import audience as aud
from profilesmith.operators import interest as itr
from profilesmith.plans import interest_jobs
from profilesmith.plans.context import audience_inputs, resolve_as_of
from profilesmith.sinks import tables as T
from profilesmith.sources.interest_log import read_log_lines, read_log_text

AS_OF = "2025-12-31"


def test_profile_from_text_folders_equals_profile_from_table(spark, sf0001, scratch):
    lines = read_log_lines(spark, sf0001)
    days = [r["dt"] for r in lines.select("dt").distinct().collect()]
    for day in days:
        # Each day's lines become one headerless text folder named by the day.
        lines.where(F.col("dt") == day).select("line").write.mode("overwrite").text(os.path.join(scratch, day))
    text = read_log_text(spark, scratch, "2024-12-31", AS_OF, missing="skip")
    from_text = itr.daily_interest_profile(text, AS_OF)
    # Text files end lines at \n, \r\n or \r, so a carriage return before the
    # line break is not part of the line read back.
    table_lines = lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    from_table = itr.daily_interest_profile(table_lines, AS_OF)
    assert spark_rows(from_text) == spark_rows(from_table)
    with pytest.raises(Exception):
        read_log_text(spark, scratch, "2024-12-31", AS_OF, missing="error").count()


def test_orc_day_folder_registers_through_repair(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    table = "orc_days_case"
    loc = os.path.join(scratch, table)
    T.ensure_partitioned_table(spark, table, df.schema, location=loc, fmt="orc")
    T.write_day_folder(df, loc, "2001-06-30", fmt="orc")
    T.recover_partitions(spark, table)
    assert {r["dt"]: r["rows"] for r in T.partition_row_counts(spark, table).collect()} == {"2001-06-30": 1}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interest_profile_plan_scans_once_without_joins_or_python(spark, sf001):
    plan = _plan(itr.daily_interest_profile(read_log_lines(spark, sf001), AS_OF))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_audience_profile_plan_has_one_scan_per_input_and_only_the_path_joins(spark, sf001):
    ed, du, up = audience_inputs(spark, sf001)
    plan = _plan(aud.daily_audience_profile(ed, du, up, AS_OF))
    assert plan.count("FileScan parquet") == 3
    assert plan.count("Join") == 2
    assert "Python" not in plan
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2025-12-31)" in plan


def test_a_log_without_audience_tables_is_processed_for_yesterday(spark, scratch):
    day = yesterday()
    rows = [(day, "f", "d\tu\tb:1\tc:1\t\t\tx:9\tp:1\tw:1", dt.datetime(2025, 1, 1))]
    spark.createDataFrame(rows, "dt string, file_name string, line string, landed_at timestamp").write.parquet(f"{scratch}/interest_lines.parquet")
    assert resolve_as_of(spark, scratch) == day
    assert interest_jobs.top_active_users(spark, scratch).count() == 1
