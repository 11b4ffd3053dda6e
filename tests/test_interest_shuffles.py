"""How often the interest jobs move their rows, and sums kept by batch."""

from __future__ import annotations

from profilesmith.operators.interest import daily_interest_profile, merged_days, profiles_from_daily_state
from profilesmith.operators.tags import gathered_fields, tag_sums
from profilesmith.plans.model_jobs import _for_fitting
from profilesmith.sinks.tables import bucketed_table
from profilesmith.sources.interest_log import kept_lines

# Two made-up log lines of one user.
LINES = [("2025-12-30", "d\tu\tb:1,b:2\t\t\t\t\t\tw:1"), ("2025-12-31", "d\tu\tb:4\t\t\t\t\t\tx")]


def test_profile_moves_fields_once_and_lists_once(spark, capsys):
    profile = daily_interest_profile(spark.createDataFrame(LINES, "dt string, line string"), "2025-12-31")
    row = profile.first()
    assert (row.long_brand_id, row.short_search_word, row.mid_cid1) == (["b;7"], ["w;1"], [])
    capsys.readouterr()
    profile.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_profiles_of_two_days_move_sums_once(spark, capsys):
    days = ["2025-12-30", "2025-12-31"]
    lines = spark.createDataFrame([*LINES, ("2024-12-30", "d\tv\tb:8\t\t\t\t\t\tx")], "dt string, line string")
    kept = kept_lines(lines).withColumn("dt", merged_days(days))
    both = profiles_from_daily_state(tag_sums(kept, ("user_pin",), within=("dt",)), kept.select("user_pin", "dt"), days)
    for day in days:
        got = both.where(f"as_of = '{day}'").drop("as_of")
        assert sorted(got.collect()) == sorted(daily_interest_profile(lines, day).collect())
    capsys.readouterr()
    both.explain()
    # The fields, the days of users, and the finished lists.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3


def test_days_in_the_same_horizons_are_one(spark):
    days = spark.createDataFrame([("2025-02-01",), ("2025-03-01",), ("2025-10-02",), ("2025-12-31",)], "dt string")
    assert [r[0] for r in days.select(merged_days(["2025-12-31"])).collect()] == ["2024-12-31"] * 2 + ["2025-10-02", "2025-12-01"]


def test_bucketed_rows_stay_where_they_are(spark, tmp_path, capsys):
    rows = bucketed_table(spark.range(9).selectExpr("id % 2 AS k", "id"), "bucketed_rows_test", str(tmp_path / "b"), ["k"], 4)
    sums = rows.groupBy("k", "id").count()
    assert sums.count() == 9
    capsys.readouterr()
    sums.explain()
    assert "Exchange" not in capsys.readouterr().out
    spark.sql("DROP TABLE bucketed_rows_test")


def test_token_partitions_follow_the_input(spark):
    lines = spark.range(0, 40, 1, 40).selectExpr("'u' AS user_pin", "'b:1' AS brand_id")
    assert gathered_fields(lines, ["user_pin"], dims=["brand_id"]).rdd.getNumPartitions() == 320


def test_fitting_partitions_do_not_follow_the_input(spark):
    assert _for_fitting(spark.range(0, 999, 1, 333)).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
