"""Approximate and iterative jobs against exact brute-force answers on the same tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from oracle import duck
from profilesmith.plans import audience_jobs as A
from profilesmith.plans.sql import paths_sql, render

AS_OF = "2025-12-31"


def _root(folder):
    from data_folder import data_root

    return os.path.join(data_root(), folder)


def _audiences(con):
    sql = render(f"SELECT DISTINCT bpin, user_pin FROM ({paths_sql(attrs=())}) WHERE bpin IS NOT NULL", as_of=AS_OF)
    members = defaultdict(set)
    for bpin, user in con.execute(sql).fetchall():
        members[bpin].add(user)
    return members


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_components_match_union_find(spark, folder):
    root = _root(folder)
    edges = duck(root).execute(
        f"SELECT device_id, pin FROM device_user WHERE dt = '{AS_OF}' AND device_id IS NOT NULL "
        "AND pin IS NOT NULL AND pin <> ''"
    ).fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, u in edges:
        a, b = find(("device", d)), find(("user", u))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {}
    for nodes in groups.values():
        users = sorted(n[1] for n in nodes if n[0] == "user")
        devices = [n for n in nodes if n[0] == "device"]
        for kind, node_id in nodes:
            expected[(kind, node_id)] = (users[0], len(users), len(devices))
    got = {
        (r["node_type"], r["node_id"]): (r["component"], r["users"], r["devices"])
        for r in A.identity_components(spark, root, AS_OF).collect()
    }
    assert got == expected


def test_approx_distinct_users_within_bounds(spark, sf001):
    members = _audiences(duck(sf001))
    got = {r["bpin"]: r["users_est"] for r in A.approx_distinct_users_per_entity(spark, sf001, AS_OF).collect()}
    assert set(got) == set(members)
    for bpin, users in members.items():
        exact = len(users)
        assert abs(got[bpin] - exact) <= max(0.05 * exact, 2 if exact < 40 else 0), bpin


def test_approx_spend_quantiles_within_rank_bounds(spark, sf001):
    con = duck(sf001)
    spend = defaultdict(list)
    sql = render(
        f"SELECT bpin, user_average_order_amount_in_6_months AS v FROM ({paths_sql()}) WHERE bpin IS NOT NULL",
        as_of=AS_OF,
    )
    import re

    pattern = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
    for bpin, v in con.execute(sql).fetchall():
        if v is not None and pattern.fullmatch(v):
            spend[bpin].append(float(v))
    rows = A.approx_spend_quantiles_per_entity(spark, sf001, AS_OF).collect()
    assert {r["bpin"] for r in rows} == set(spend)
    for r in rows:
        values = sorted(spend[r["bpin"]])
        n = len(values)
        assert r["spend_paths"] == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == got]
            assert ranks, (r["bpin"], got)
            target = q * n
            assert min(abs(k - target) for k in ranks) <= slack + 1, (r["bpin"], q)


def test_approx_entity_overlap_bounds(spark, sf001):
    members = _audiences(duck(sf001))
    got = {(r["bpin"], r["partner"]): r["jaccard_est"] for r in A.approx_entity_overlap(spark, sf001, AS_OF).collect()}
    keys = sorted(members)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            j = len(members[a] & members[b]) / len(members[a] | members[b])
            if j >= 0.3:
                assert (a, b) in got and (b, a) in got
            if (a, b) in got:
                assert j >= 0.1 and abs(got[(a, b)] - j) <= 0.05


def test_sampled_profile_is_repeatable_and_close(spark, sf001):
    first = A.sampled_audience_profile(spark, sf001, AS_OF, seed=5)
    second = A.sampled_audience_profile(spark, sf001, AS_OF, seed=5)
    from oracle import spark_rows

    assert spark_rows(first) == spark_rows(second)
    exact = {
        (r["bpin"], r["attribute"], r["value"]): r["share"]
        for r in A.audience_histogram_long(spark, sf001, AS_OF).collect()
    }
    sizes = {r["bpin"]: r["paths"] for r in A.entity_audience_size(spark, sf001, AS_OF).collect()}
    for r in first.collect():
        key = (r["bpin"], r["attribute"], r["value"])
        assert key in exact
        if sizes[r["bpin"]] >= 10000:
            assert abs(r["share_est"] - exact[key]) <= 0.02


def _valid_tokens(con, dims, where):
    from profilesmith.plans.sql import kept_lines_sql, valid_tokens_sql

    sql = (
        f"WITH kept AS ({kept_lines_sql(where)}) SELECT dim, tag, weight FROM ({valid_tokens_sql('kept', 'dt, user_pin')}) "
        f"WHERE dim IN ({', '.join(repr(d) for d in dims)})"
    )
    return con.execute(sql).fetchall()


def test_approx_distinct_tags_within_two_percent(spark, sf001):
    from profilesmith.plans import interest_jobs as I

    con = duck(sf001)
    got = {(r["dim"], r["horizon"]): r["tags_est"] for r in I.approx_distinct_tags_per_dimension(spark, sf001, AS_OF).collect()}
    assert len(got) == 21
    for horizon, n in (("long", 365), ("mid", 90), ("short", 30)):
        where = f"dt BETWEEN CAST(DATE '{AS_OF}' - {n} AS VARCHAR) AND '{AS_OF}'"
        exact = defaultdict(set)
        for dim, tag, _ in _valid_tokens(con, ("brand_id", "cid1", "cid2", "cid3", "blc", "product", "search_word"), where):
            exact[dim].add(tag)
        for dim, tagset in exact.items():
            assert abs(got[(dim, horizon)] - len(tagset)) <= 0.02 * len(tagset), (dim, horizon)


def test_approx_top_search_words_bounds(spark, sf001):
    from profilesmith.plans import interest_jobs as I

    con = duck(sf001)
    where = f"dt BETWEEN CAST(DATE '{AS_OF}' - 365 AS VARCHAR) AND '{AS_OF}'"
    totals = defaultdict(int)
    for _, tag, w in _valid_tokens(con, ("search_word",), where):
        totals[tag] += w
    n = sum(totals.values())
    ranked = sorted(totals.values(), reverse=True)
    kth = ranked[99] if len(ranked) >= 100 else 0
    got = {r["tag"]: r["weight_est"] for r in I.approx_top_search_words(spark, sf001, AS_OF).collect()}
    assert len(got) <= 100
    for tag, est in got.items():
        assert abs(est - totals[tag]) <= 0.001 * n
        assert totals[tag] >= kth - 0.002 * n
    for tag, w in totals.items():
        if w > 0.01 * n:
            assert tag in got


def test_identity_components_on_a_long_chain(spark):
    from profilesmith.operators.identity import component_nodes

    # Made-up chain: account i and i+1 share device i, so everything is one component.
    n = 80
    rows = [(f"d{i:03d}", f"u{i:03d}") for i in range(n)] + [(f"d{i:03d}", f"u{i + 1:03d}") for i in range(n)]
    edges = spark.createDataFrame(rows, "device_id string, pin string")
    got = component_nodes(edges).collect()
    assert len(got) == 2 * n + 1
    assert {r["component"] for r in got} == {"u000"}
    assert {(r["users"], r["devices"]) for r in got} == {(n + 1, n)}
