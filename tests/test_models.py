"""Held-out quality of the learned attributes."""

from __future__ import annotations

import pytest

from oracle import duck
from profilesmith.plans import model_jobs as M

AS_OF = "2025-12-31"


@pytest.mark.parametrize("job,name", [(M.gender_from_interests, "gender"), (M.age_from_interests, "age")])
def test_beats_majority_on_held_out_users(spark, sf001, job, name):
    predictions = job(spark, sf001, AS_OF)
    rows = predictions.collect()
    report = M.model_report(spark, name)
    assert report["held_out_accuracy"] >= report["majority_share"] + 0.03, report
    users = {r["user_pin"] for r in rows}
    assert len(users) == len(rows) and "" not in users
    con = duck(sf001)
    labelled = {
        u for (u,) in con.execute(
            f"SELECT DISTINCT user_pin FROM user_profile WHERE dt = '{AS_OF}' AND {name}['value'][1] IN "
            + ("('M', 'F')" if name == "gender" else f"(SELECT unnest(list_value({', '.join(repr(x) for x in report['labels'])})))")
        ).fetchall()
    }
    assert not users & labelled
    for r in rows:
        assert r["predicted"] in report["labels"]
        score = r["p_female"] if name == "gender" else r["confidence"]
        assert 0.0 <= score <= 1.0
        if name == "gender":
            assert (r["predicted"] == "F") == (r["p_female"] >= 0.5)
