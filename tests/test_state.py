"""Stateful jobs run twice on inputs that change in between give what a fresh run gives."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from profilesmith.operators.identity import propagate_attributes
from profilesmith.operators.tags import parse_tokens
from profilesmith.plans import audience_jobs as A
from profilesmith.plans import interest_jobs as I
from profilesmith.plans.model_jobs import interest_features
from profilesmith.session import shared_dir

DAY = "2025-12-31"
SCHEMA = "dt string, file_name string, line string, landed_at timestamp"


def log(spark, folder, *rows):
    """Write made-up log lines ``(day, brand list, hour of landing)`` as the log of ``folder``."""
    lines = [
        (day, f"f{i}", "\t".join(["dev", "u1", brands, "a:1", "a:1", "a:1", "a:1", "a:1", "a:1"]), dt.datetime(2025, 12, 31, hour))
        for i, (day, brands, hour) in enumerate(rows)
    ]
    spark.createDataFrame(lines, SCHEMA).write.mode("overwrite").parquet(f"{folder}/interest_lines.parquet")


def brands(profile):
    return [v for row in profile.collect() for c in profile.columns if "brand" in c for v in (row[c] or [])]


def test_incremental_profile_counts_late_lines_and_other_folders(spark, tmp_path):
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    run = lambda root: I.interest_profile_incremental(spark, root, DAY, "late_sums", "late_users", "late_profile")
    log(spark, first, (DAY, "a:2", 1), ("2025-12-20", "b:1", 1))
    assert any(v.startswith("a;2") for v in brands(run(first)))
    log(spark, first, (DAY, "a:2", 1), ("2025-12-20", "b:1", 1), ("2025-12-20", "a:9", 5))
    assert any(v.startswith("a;11") for v in brands(run(first)))
    log(spark, second, (DAY, "c:4", 1))
    assert all(v.startswith("c;4") for v in brands(run(second)))


def test_corrected_day_leaves_quarantine(spark, tmp_path):
    folder = str(tmp_path)
    log(spark, folder, (DAY, "a:2\tone field too many", 1))
    assert I.interest_log_parse(spark, folder, "fix_parsed", "fix_rejected").count() == 0
    assert spark.table("fix_rejected").count() == 1
    log(spark, folder, (DAY, "a:2", 1))
    assert I.interest_log_parse(spark, folder, "fix_parsed", "fix_rejected").count() == 1
    assert spark.table("fix_rejected").count() == 0


def test_withdrawn_day_leaves_daily_sums(spark, tmp_path):
    folder = str(tmp_path)
    log(spark, folder, (DAY, "a:2", 1), ("2025-12-20", "b:1", 1))
    I.interest_daily_tag_sums(spark, folder, "gone_sums").count()
    log(spark, folder, (DAY, "a:2", 1))
    assert {r["dt"] for r in I.interest_daily_tag_sums(spark, folder, "gone_sums").collect()} == {DAY}


def test_stopped_backfill_resumes_without_rewriting(spark, tmp_path, monkeypatch):
    folder, target = str(tmp_path / "log"), tmp_path / "profiles"
    log(spark, folder, ("2025-12-20", "a:2", 1))
    run = lambda: I.interest_profile_backfill(
        spark, folder, "2025-12-28", DAY, table="stopped_backfill", location=str(target)
    )
    publish, written = I.publish_partition, []

    def stop_after_two(df, table, day, *rest):
        if len(written) == 2:
            raise RuntimeError("stopped")
        written.append(day)
        return publish(df, table, day, *rest)

    monkeypatch.setattr(I, "publish_partition", stop_after_two)
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    monkeypatch.setattr(I, "publish_partition", publish)
    finished = {f: f.stat().st_mtime_ns for f in target.rglob("*.parquet")}
    assert {f.parent.name for f in finished} == {"dt=2025-12-28", "dt=2025-12-29"}
    assert sorted(r["dt"] for r in run().collect()) == ["2025-12-28", "2025-12-29", "2025-12-30", DAY]
    assert all(f.stat().st_mtime_ns == at for f, at in finished.items())
    log(spark, folder, ("2025-12-20", "changed:2", 1))
    assert {v for v in brands(run()) if v != "-1"} == {"changed;2"}


def test_stopped_audience_backfill_keeps_finished_days(spark, sf001, tmp_path, monkeypatch):
    run = lambda: A.audience_profile_backfill(spark, sf001, last=DAY, table="stopped_audience", location=str(tmp_path))
    publish, written = A.publish_partition, []

    def stop_after_two(df, table, day, *rest):
        if len(written) == 2:
            raise RuntimeError("stopped")
        written.append(day)
        return publish(df, table, day, *rest)

    monkeypatch.setattr(A, "publish_partition", stop_after_two)
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    monkeypatch.setattr(A, "publish_partition", publish)
    finished = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    assert {f.parent.name for f in finished} == {"dt=2025-12-29", "dt=2025-12-30"}
    assert {r["dt"] for r in run().select("dt").distinct().collect()} == {"2025-12-29", "2025-12-30", DAY}
    assert all(f.stat().st_mtime_ns == at for f, at in finished.items())


def test_model_features_follow_tag_weights(spark, tmp_path):
    folder = str(tmp_path)
    times = lambda: interest_features(spark, folder, DAY).first()["terms"].count("brand_id=a")
    log(spark, folder, (DAY, "a:2", 1))
    light = times()
    log(spark, folder, (DAY, "a:200", 1))
    assert 0 < light < times()


def test_dimension_without_valid_tags_counts_zero(spark, tmp_path):
    log(spark, str(tmp_path), (DAY, "no weight", 1))
    rows = I.approx_distinct_tags_per_dimension(spark, str(tmp_path), DAY).collect()
    assert len(rows) == 21
    assert {r["tags_est"] for r in rows if r["dim"] == "brand_id"} == {0.0}


def test_weight_beyond_64_bits_is_an_error(spark):
    with pytest.raises(Exception, match="beyond 64 bits"):
        parse_tokens(spark.createDataFrame([("a:99999999999999999999",)], "token string")).collect()


def test_attributes_reach_the_end_of_a_long_chain(spark):
    n = 52
    edges = spark.createDataFrame([(f"d{i}", f"u{j:03}") for i in range(n) for j in (i, i + 1)], "device_id string, pin string")
    values = spark.range(n + 1).select(
        F.format_string("u%03d", "id").alias("user_pin"), F.lit("age").alias("attribute"), F.when(F.col("id") == 0, "young").alias("value")
    )
    assert propagate_attributes(edges, values).where("value is null").count() == 0


def test_later_rounds_handle_only_what_is_missing(spark):
    edges = spark.createDataFrame([("d1", "a"), ("d1", "b"), ("d2", "b"), ("d2", "c"), ("d3", "d")], "device_id string, pin string")
    values = spark.createDataFrame([(u, "age", "young" if u in "ad" else None) for u in "abcd"], "user_pin string, attribute string, value string")
    before = set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/attribute-rounds-*"))
    got = {r["user_pin"]: r["filled_round"] for r in propagate_attributes(edges, values).collect()}
    assert got == {"a": None, "b": 1, "c": 2, "d": None}
    (folder,) = set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/attribute-rounds-*")) - before
    assert [spark.read.parquet(f"{folder}/{n}").count() for n in (1, 2)] == [2, 1]
