"""Hard negatives and whitening on small made-up vectors, against brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from profilesmith.llm import hard_negatives, whitening
from profilesmith.llm.vectors import in_steps, is_finite

SCHEMA = "vec_id long, label int, vector array<long>, anchor_id string"


def made_up(n: int = 300, dims: int = 12) -> list[tuple]:
    """Vectors in a few clusters; a third are equal, and some rows repeat or miss a value."""
    rng = np.random.default_rng(4)
    centres = rng.integers(-40, 40, (5, dims))
    vectors = [centres[0] if i % 3 == 0 else centres[i % 5] + rng.integers(-25, 25, dims) for i in range(n)]
    rows = [(i, int(rng.integers(4)), [int(c) for c in v], "x") for i, v in enumerate(vectors)]
    return rows + rows[:5] + [(None, 1, rows[0][2], "x"), (n, None, rows[1][2], "x"), (n + 1, 2, None, None)]


def nearest_by_hand(rows, anchors, k, least):
    full = {r[0]: (r[1], np.array(r[2])) for r in rows if None not in r[:3]}
    out = set()
    for a in anchors:
        label, own = full[a]
        ranked = sorted(((-int(v @ own), i) for i, (_, v) in full.items() if i != a))
        for score, positive in [(-s, i) for s, i in ranked if full[i][0] == label][:k]:
            below = [(-s, i) for s, i in ranked if full[i][0] != label and least * score <= -100 * s <= 100 * score][:k]
            out |= {(a, positive, rank + 1, i, score, s) for rank, (s, i) in enumerate(below)}
    return out


@pytest.mark.parametrize("rows_at_once,anchors_at_once", [(32_768, 4_096), (20, 3)])
def test_hard_negatives_equal_a_direct_search(spark, monkeypatch, rows_at_once, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "ROWS", rows_at_once)  # so that blocks of rows and anchors meet
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors_at_once)
    rows = made_up()
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 25 == 0, positives=4, negatives=4)
    assert {tuple(r) for r in found.collect()} == nearest_by_hand(rows, range(0, 300, 25), 4, 80)


def test_hard_negatives_of_few_or_large_vectors(spark):
    mine = lambda rows: hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert mine([]) == [] == mine([(0, 1, [1, 2], "x")])
    large = 2**30
    rows = [(0, 1, [large, 1], "x"), (1, 1, [large, 3], "x"), (2, 2, [large, 2], "x"), (3, 2, [large, 4], "x")]
    assert [tuple(r) for r in mine(rows)] == [(0, 1, 1, 2, large**2 + 3, large**2 + 2)]


@pytest.mark.parametrize("repeats_count", [True, False])
def test_whitened_vectors_are_uncorrelated(spark, repeats_count):
    rows = [r for r in made_up() if r[2] is not None]
    far = spark.createDataFrame(rows, SCHEMA).withColumn("vector", F.transform("vector", lambda x: x + 1_000_000))
    found = whitening.whiten(far, 6, repeats_count).orderBy("component", "vec_id").collect()
    x = np.array([r[2] for r in rows]) + 1_000_000
    fitted = x if repeats_count else np.unique(x, axis=0)
    centred = fitted - fitted.mean(0)
    variance = np.linalg.eigvalsh(centred.T @ centred / len(fitted))[::-1]
    assert len(found) == 6 * len(rows) and {r["n"] for r in found} == {len(fitted)}
    by_component = [next(r["explained"] for r in found if r["component"] == c + 1) for c in range(6)]
    assert by_component == pytest.approx(variance[:6] / variance.sum())
    deviation = {r[0]: int(((len(fitted) * v - fitted.sum(0)) ** 2).sum()) for r, v in zip(rows, x)}
    assert all(r["deviation"] == deviation[r["vec_id"]] for r in found)
    assert found[0]["identity_error"] < 1e-9
    if repeats_count:
        white = np.array([r["whitened"] for r in found]).reshape(6, -1)
        assert np.abs(white @ white.T / len(rows) - np.eye(6)).max() < 1e-9


def test_whitening_without_variance(spark):
    rows = lambda items: spark.createDataFrame(items, "vec_id long, vector array<long>")
    assert whitening.whiten(rows([])).count() == 0 == whitening.whiten(rows([(1, [5, 5]), (2, [5, 5]), (3, None)])).count()
    line = whitening.whiten(rows([(1, [5, 5]), (2, [7, 5]), (None, [9, 5])])).collect()
    assert {r["component"] for r in line} == {1} and {r["vec_id"] for r in line} == {1, 2, None}


def test_finite_vectors_in_steps(spark):
    rows = [(1, [0.5, -0.26]), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("inf")]), (5, None), (6, [])]
    df = spark.createDataFrame(rows, "i int, v array<float>").where(is_finite("v"))
    assert {r[0]: r[1] for r in df.select("i", in_steps("v", 4)).collect()} == {1: [2, -2], 6: []}
