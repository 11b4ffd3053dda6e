"""Reach plans and search word corrections against direct searches."""

from __future__ import annotations

import itertools
import os

import pytest

from profilesmith.plans.search_jobs import close_words, search_word_corrections

DAY = "2025-12-31"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    cut = [b[:i] + b[i + 1 :] for i in range(len(b))]
    return a != b and (a in cut if len(a) < len(b) else any(a[:i] + a[i + 1 :] == c for i, c in enumerate(cut)))


def test_corrections_equal_a_search_of_all_pairs(spark):
    # Made-up words: every mix of two letters, one of them outside the basic plane.
    words = {"".join(w): 1 + (i * 7) % 31 for n in (3, 4, 5, 6) for i, w in enumerate(itertools.product("a𠮷", repeat=n))}
    expected = set()
    for word, users in words.items():
        close = [(-n, other.encode(), other) for other, n in words.items() if n >= 5 * users and one_edit(word, other)]
        if len(word) >= 5 and close:
            expected.add((word, users, min(close)[2], -min(close)[0]))
    found = close_words(spark.createDataFrame(list(words.items()), "word string, users long"))
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 10


def test_case_spaces_and_repeats_do_not_matter(spark, tmp_path):
    # Made-up log lines.
    line = lambda user, word: (DAY, "f", f"d\t{user}\t\t\t\t\t\t\t{word}:1")
    rows = [line(f"u{i}", w) for i, w in enumerate(["Red  Shoes", " red shoes", "red shoes", "RED SHOES", "red shoes"])]
    rows += [line("u9", "red shoos")] * 3 + [line("", "red shoe")]
    spark.createDataFrame(rows, "dt string, file_name string, line string").write.parquet(f"{tmp_path}/interest_lines.parquet")
    assert [tuple(r) for r in search_word_corrections(spark, str(tmp_path)).collect()] == [("red shoos", 1, "red shoes", 5)]
