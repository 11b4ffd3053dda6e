"""The quality classifier on made-up documents: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from profilesmith.llm import quality

WORDS = ["".join(w) for w in np.random.default_rng(2).choice(list("aeilnorst"), (400, 5))]


def prose(rng, n: int = 120) -> str:
    return " ".join(rng.choice(WORDS, n)).capitalize() + "."


def junk(rng, kind: int) -> str:
    """Made-up poor passages: symbols after each word, capitals, or words repeated over and over."""
    words = list(rng.choice(WORDS, 90))
    if kind == 0:
        return " ".join(w + "%%%" for w in words)
    return " ".join(words).upper() if kind == 1 else " ".join(w for w in words[:10] for _ in range(9))


def test_poor_passages_are_found_inside_good_text(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        parts = [prose(rng) for _ in range(int(rng.integers(1, 5)))]
        if i % 4 == 0:
            parts.insert(int(rng.integers(len(parts) + 1)), junk(rng, i // 4 % 3))
        rows.append((i, "\n".join(parts), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)] + [(None, 1), (3, 7), (5, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.train(docs, labels)).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 != 0) for i in range(400, 600)]
    assert len(scores) == 600 and sum(right) >= 194


def test_scores_do_not_depend_on_other_rows(spark):
    rng = np.random.default_rng(5)
    texts = [prose(rng, 5), "", "é漢字 😀", "a", "ab", junk(rng, 0) * 40, "x" * 300_000, prose(rng, 3000)]
    sizes = np.array([len(t.encode()) for t in texts])
    first, starts, ends = quality.passages(np.cumsum(sizes) - sizes, np.cumsum(sizes))
    x = quality.encode(np.frombuffer("".join(texts).encode(), np.uint8), starts, ends)
    model = quality.fit(x, first, np.arange(len(texts)) % 2, np.ones(len(texts)), steps=20)
    alone = [model.scores(pa.array([t]))[0] for t in texts]
    assert np.allclose(model.scores(pa.array(["before", *texts, "after"]))[1:-1], alone, atol=1e-6)
    assert np.allclose(model.scores(pa.array(["before", *texts]).slice(1)), alone, atol=1e-6)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "some text"), (3, "some text"), (3, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.train(docs, labels)
    found = quality.score_quality(docs, model).collect()
    assert len(found) == 5 and all(0 <= r["score"] <= 1 for r in found)
    assert quality.score_quality(docs.limit(0), model).count() == 0
    one_class = quality.train(docs, spark.createDataFrame([(1, 1), (3, 1)], "doc_id long, quality int"))
    assert all(r["score"] > 0.5 for r in quality.score_quality(docs, one_class).collect())
