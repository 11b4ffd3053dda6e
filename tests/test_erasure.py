"""Which rows a request to erase a user finds."""

from __future__ import annotations

from profilesmith.plans.erasure_jobs import requested_rows


def test_ids_meet_requests_without_their_row(spark, capsys):
    # Made-up log lines: a spaced id, a request in the last field, and one that names nobody asked for.
    lines = [("d1", " u1 \tx"), ("d1", " u1 \tx"), ("d2", "y\tu2"), ("d2", "u11\tU1"), ("d3", "\t")]
    rows = spark.createDataFrame(lines, "dt string, line string")
    requests = spark.createDataFrame([("u1",), ("u2 ",), ("",), (None,)], "user_pin string")
    found = requested_rows(rows, requests)
    assert sorted(r["dt"] for r in found.collect()) == ["d1", "d2"]
    capsys.readouterr()
    found.hint("merge").explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("line" in line for line in shuffles)
