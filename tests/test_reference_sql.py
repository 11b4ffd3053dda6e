"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import diff, duck, spark_rows, sql_rows
from profilesmith.plans import audience_jobs as A
from profilesmith.plans import interest_jobs as I
from profilesmith.plans.sql import render

AS_OF = "2025-12-31"
PARAMS = {"as_of": AS_OF, "k": 100, "n": 20, "prev": "2025-12-30"}

def _suffix(root: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in os.path.basename(root))


def _per_day(sql, days):
    return "\nUNION ALL\n".join(f"SELECT '{d}' AS dt, * FROM ({render(sql, as_of=d)})" for d in days)


@pytest.mark.parametrize(
    "job,sql,days",
    [
        (lambda s, r: A.audience_profile_backfill(s, r, last=AS_OF, table="t_aud_backfill"), A.AUDIENCE_PROFILE_SQL,
         ["2025-12-29", "2025-12-30", "2025-12-31"]),
        (lambda s, r: I.interest_profile_backfill(s, r, last=AS_OF, table="t_int_backfill"), I.INTEREST_PROFILE_SQL,
         [f"2025-12-{d}" for d in range(25, 32)]),
    ],
)
def test_backfills_equal_daily_runs(spark, sf001, job, sql, days):
    got = spark_rows(job(spark, sf001))
    expected = sql_rows(duck(sf001), _per_day(sql, days))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("seeds", [2, 20])
def test_brand_pairs_exact_with_small_seed_sets(spark, sf001, seeds):
    got = spark_rows(I.brand_cooccurrence(spark, sf001, AS_OF, seed_brands=seeds))
    expected = sql_rows(duck(sf001), render(I.BRAND_PAIRS_SQL, **PARAMS))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("threshold", [1, 2, 5])
def test_entity_overlap_exact_with_heavy_users_split_off(spark, folder, threshold):
    from data_folder import data_root

    root = os.path.join(data_root(), folder)
    got = spark_rows(A.entity_audience_overlap(spark, root, AS_OF, heavy_threshold=threshold))
    expected = sql_rows(duck(root), render(A.ENTITY_OVERLAP_SQL, as_of=AS_OF, k=10))
    assert got == expected, diff(got, expected)
