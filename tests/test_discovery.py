"""Look-alikes, clusters, embeddings and attribute propagation against direct computations."""

from __future__ import annotations

import math
from collections import defaultdict

from oracle import duck
from profilesmith.operators.identity import propagate_attributes
from profilesmith.plans import discovery_jobs as D
from profilesmith.plans.sql import kept_lines_sql, paths_sql, render, valid_tokens_sql

AS_OF = "2025-12-31"
LONG = f"dt BETWEEN CAST(DATE '{AS_OF}' - 365 AS VARCHAR) AND '{AS_OF}'"


def test_lookalike_scores_match_direct_dot_products(spark, sf001):
    con = duck(sf001)
    got = D.lookalike_audience(spark, sf001, AS_OF).collect()
    bpin = got[0]["bpin"]
    members = {
        u for (u,) in con.execute(
            render(f"SELECT DISTINCT user_pin FROM ({paths_sql(attrs=())}) WHERE bpin = '{bpin}'", as_of=AS_OF)
        ).fetchall()
    }
    sums = defaultdict(float)
    sql = f"WITH kept AS ({kept_lines_sql(LONG)}) SELECT user_pin, dim, tag, sum(weight) FROM ({valid_tokens_sql('kept', 'dt, user_pin')}) WHERE user_pin <> '' GROUP BY ALL"
    for user, dim, tag, w in con.execute(sql).fetchall():
        sums[(user, dim, tag)] = math.log1p(float(w))
    norms = defaultdict(float)
    for (user, _, _), w in sums.items():
        norms[user] += w * w
    vec = defaultdict(dict)
    for (user, dim, tag), w in sums.items():
        if norms[user] > 0:
            vec[user][(dim, tag)] = w / math.sqrt(norms[user])
    centroid = defaultdict(float)
    for user in members:
        for key, w in vec.get(user, {}).items():
            centroid[key] += w / len(members)
    scores = {
        u: sum(w * centroid.get(key, 0.0) for key, w in v.items())
        for u, v in vec.items()
        if u not in members
    }
    scores = {u: s for u, s in scores.items() if any(key in centroid for key in vec[u])}
    best = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[: len(got)]
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r, (user, score) in zip(got, best):
        assert r["user_pin"] not in members
        assert abs(r["score"] - scores[r["user_pin"]]) < 1e-9
        assert abs(r["score"] - score) < 1e-9


def test_lookalike_tags_do_not_move_to_meet_the_audience(spark, sf0001, capsys):
    lookalikes = D.lookalike_audience(spark, sf0001, AS_OF)
    capsys.readouterr()
    lookalikes.explain()
    out = capsys.readouterr().out
    assert "Exchange" in out and "LeftAnti" not in out and "LeftSemi" not in out


def test_clusters_cover_users_and_repeat(spark, sf001):
    first = {r["user_pin"]: r["cluster"] for r in D.user_interest_clusters(spark, sf001, AS_OF).collect()}
    second = {r["user_pin"]: r["cluster"] for r in D.user_interest_clusters(spark, sf001, AS_OF).collect()}
    assert first == second
    assert "" not in first
    assert set(first.values()) <= set(range(12))


def test_embeddings_cover_frequent_terms(spark, sf001):
    rows = D.tag_embeddings(spark, sf001, AS_OF).collect()
    assert rows
    for r in rows:
        assert len(r["vector"]) == 32 and all(math.isfinite(x) for x in r["vector"])
        assert r["term"] == f"{r['dim']}={r['tag']}"


def test_propagation_follows_shared_devices(spark):
    edges = spark.createDataFrame(
        [("d1", "u1"), ("d1", "u2"), ("d2", "u2"), ("d2", "u3"), ("d3", "u4")], "device_id string, pin string"
    )
    values = spark.createDataFrame(
        [("u1", "age", "A"), ("u2", "age", None), ("u3", "age", None), ("u4", "age", None)],
        "user_pin string, attribute string, value string",
    )
    got = {r["user_pin"]: (r["value"], r["filled_round"]) for r in propagate_attributes(edges, values).collect()}
    assert got == {"u1": ("A", None), "u2": ("A", 1), "u3": ("A", 2), "u4": (None, None)}


def test_embeddings_place_cooccurring_terms_closer_than_random(spark, sf001):
    import random

    rows = D.tag_embeddings(spark, sf001, AS_OF).collect()
    vec = {r["term"]: r["vector"] for r in rows}
    con = duck(sf001)
    sql = (
        f"WITH kept AS ({kept_lines_sql(LONG)}) SELECT device_id, user_pin, dt, brand_id, cid1 FROM kept"
    )
    pairs = []
    for _, _, _, brand, cid1 in con.execute(sql).fetchall():
        b = [f"brand_id={t.split(':')[0]}" for t in brand.split(",") if ":" in t]
        c = [f"cid1={t.split(':')[0]}" for t in cid1.split(",") if ":" in t]
        pairs += [(x, y) for x in b for y in c if x in vec and y in vec]

    def cos(a, b):
        va, vb = vec[a], vec[b]
        num = sum(x * y for x, y in zip(va, vb))
        den = math.sqrt(sum(x * x for x in va) * sum(y * y for y in vb)) or 1.0
        return num / den

    rng = random.Random(3)
    terms = sorted(vec)
    together = [cos(a, b) for a, b in pairs[:2000]]
    apart = [cos(rng.choice(terms), rng.choice(terms)) for _ in range(2000)]
    assert together and sum(together) / len(together) > sum(apart) / len(apart)
