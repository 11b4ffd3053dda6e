"""Hand-built cases for token parsing, line splitting, horizons and histograms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from profilesmith.functions.dates import parse_day
from profilesmith.operators import audience as aud
from profilesmith.operators import interest as itr
from profilesmith.operators import tags
from profilesmith.sources.interest_log import kept_lines

D = "2001-06-30"


def _line(device, user, brand="", cid1="", search="s:1", extra=""):
    return "\t".join([device, user, brand, cid1, "", "", "", "", search]) + extra


def test_token_rules(spark):
    tokens = [
        "a:3", "a:007", "A:1", " e:2", "b:0", ":5", "c:4:", "d:4::", "x;y:6", "品牌:8",
        "", "f", "g:", "h::3", "i:1:2", "j:-1", "k:+1", "l:1.5", "m: 1", "n:３", "o:3 ", "p:1\r",
    ]
    field = ",".join(tokens)
    lines = spark.createDataFrame([(D, _line("d1", "u1", brand=field))], "dt string, line string")
    merged = tags.merge_weighted_tags(kept_lines(lines, keep=()))
    got = {r["dim"]: r["tags"] for r in merged.collect()}
    assert got["brand_id"] == ["a;10", "品牌;8", "x;y;6", ";5", "c;4", "d;4", " e;2", "A;1", "b;0"]
    assert got["cid1"] == []


def test_token_audit_flags(spark):
    lines = spark.createDataFrame(
        [(D, _line("d1", "u1", brand="a:007,c:4:,:5,g:,h::3,j:-1,l:1.5,m: 1,o:3 ,,"))],
        "dt string, line string",
    )
    rows = tags.all_tokens(kept_lines(lines), ("dt", "user_pin")).where(F.col("dim") == "brand_id").collect()
    by_token = {r["token"]: (r["valid"], r["tag"], r["weight"]) for r in rows}
    assert by_token["a:007"] == (True, "a", 7)
    assert by_token["c:4:"] == (True, "c", 4)
    assert by_token[":5"] == (True, "", 5)
    for bad in ("g:", "h::3", "j:-1", "l:1.5", "m: 1", "o:3 "):
        assert by_token[bad] == (False, None, None)
    assert "" not in by_token


def test_sum_exceeds_32_bits(spark):
    lines = spark.createDataFrame([(D, _line("d1", "u1", brand="a:2147483647,a:1"))], "dt string, line string")
    got = tags.merge_weighted_tags(kept_lines(lines, keep=())).where("dim = 'brand_id'").first()["tags"]
    assert got == ["a;2147483648"]


def test_field_count_rules(spark):
    rows = [
        (D, _line("d1", "u1")),
        (D, _line("d2", "u2", search="")),  # empty last field: eight fields
        (D, _line("d3", "u3", extra="\t\t")),  # trailing tabs are dropped
        (D, _line("d4", "u4", extra="\tx")),  # a tenth field
        (D, _line("d5", "u5", search="s:1\r")),  # carriage return stays in the field
        (D, _line("d6", "u6", search="s:1\r", extra="\t")),
    ]
    lines = spark.createDataFrame(rows, "dt string, line string")
    kept = {r["device_id"]: r["search_word"] for r in kept_lines(lines).collect()}
    assert kept == {"d1": "s:1", "d3": "s:1", "d5": "s:1\r", "d6": "s:1\r"}


def test_horizon_edges(spark):
    rows = [
        ("2001-06-30", _line("d1", "u1", brand="a:2,b:5", cid1="c:1")),
        ("2001-05-31", _line("d2", "u1", brand="a:3")),
        ("2001-05-30", _line("d1", "u1", brand="b:10")),
        ("2001-04-01", _line("d3", "u2", brand="a:1")),
        ("2001-03-31", _line("d3", "u2", brand="a:4")),
        ("2000-06-30", _line("d4", "u3", brand="z:7")),
        ("2000-06-29", _line("d5", "u4", brand="z:1")),
        ("2001-07-01", _line("d5", "u4", brand="z:1")),
        ("2001-06-30", _line("d6", "u5", brand="a:1", search="")),
        ("2001-06-30", _line("d7", "u6", brand="a:1", extra="\t\t")),
        ("2001-06-30", _line("d8", "u7", brand="a:1", extra="\tx")),
        ("2001-06-30", _line("d9", "", brand="a:1")),
        ("2001-06-30", _line("d10", "u8", brand="junk", search="junk")),
    ]
    lines = spark.createDataFrame(rows, "dt string, line string")
    got = {r["user_pin"]: r for r in itr.daily_interest_profile(lines, D).collect()}
    assert set(got) == {"", "u1", "u2", "u3", "u6", "u8"}
    expect = {
        "": (["a;1"], ["a;1"], ["a;1"], [], []),
        "u1": (["b;15", "a;5"], ["b;15", "a;5"], ["a;5", "b;5"], ["c;1"], ["c;1"]),
        "u2": (["a;5"], ["a;1"], ["-1"], [], ["-1"]),
        "u3": (["z;7"], ["-1"], ["-1"], [], ["-1"]),
        "u6": (["a;1"], ["a;1"], ["a;1"], [], []),
        "u8": ([], [], [], [], []),
    }
    for user, (lb, mb, sb, lc, sc) in expect.items():
        r = got[user]
        assert (r["long_brand_id"], r["mid_brand_id"], r["short_brand_id"], r["long_cid1"], r["short_cid1"]) == (
            lb, mb, sb, lc, sc
        ), user


def _attr(values):
    return None if values is None else {"value": values}


def test_audience_histograms(spark):
    ed = spark.createDataFrame(
        [("b1", "d1", D), ("b1", "d2", D), ("b1", "d3", D), ("b1", "d4", D), ("b2", "d5", D),
         ("b2", "d5", D), ("b3", "d9", D), (None, "d1", D), ("b4", "d1", "2001-06-29")],
        "bpin string, device_id string, dt string",
    )
    du = spark.createDataFrame(
        [("d1", "u1", D), ("d2", "u1", D), ("d3", "u2", D), ("d4", "u3", D), ("d5", "u2", D),
         ("d5", "u4", D), ("d9", "u1", "2001-06-29")],
        "device_id string, pin string, dt string",
    )
    schema = "user_pin string, age struct<value:array<string>>, gender struct<value:array<string>>, dt string"
    up = spark.createDataFrame(
        [("u1", _attr(["26", "99"]), _attr(["F"]), D), ("u2", _attr(["36"]), _attr(["M"]), D),
         ("u3", _attr([]), _attr(["F"]), D), ("u4", None, _attr([""]), D),
         ("u1", _attr(["16"]), _attr(["M"]), "2001-06-29")],
        schema,
    )
    paths = aud.join_paths(ed, du, up, D, attrs=("age", "gender"))
    assert paths.count() == 9
    cols = (("age_count_map", "age"), ("gender_count_map", "gender"))
    got = {r["bpin"]: (r["age_count_map"], r["gender_count_map"]) for r in aud.audience_profile(paths, cols).collect()}
    assert got == {"b1": ("1,26:2,36:1", "F:3,M:1"), "b2": ("2,36:2", ":2,M:2")}


def test_strict_days():
    with pytest.raises(ValueError):
        parse_day("2001-02-30")
    with pytest.raises(ValueError):
        parse_day("2001-2-3")
