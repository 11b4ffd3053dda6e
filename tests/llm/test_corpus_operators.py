"""Corpus operators on small made-up tables, odd rows included, against brute-force answers."""

from __future__ import annotations

import zlib
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from profilesmith.llm import decontamination, exact_dedup, license_scan, ngram_scores, sharding, simhash_dedup, source_mixing
from profilesmith.llm import token_counts, token_files, toxicity
from profilesmith.llm.common import small_batches
from profilesmith.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, row_number long, part int"
# Made-up texts: NULL, empty, white space only, copies, special tokens, a long one; ids repeat and may be NULL.
ROWS = [
    (1, None, None, None, 7, 7), (2, "", "en", "b", None, 0), (3, " \t\n ", "en", "b", 1, 0),
    (4, "Some Words here, and more words.\nA line", "en", "a", 1, 1), (5, "some words HERE, and more words.\nA line", "en", "a", 1, 1),
    (6, "a   b \n\n c <|endoftext|> d  ", "en", None, 1, 1), (7, "é漢字 😀 don't they're 12 345", "fr", "é", 1, 1),
    (8, "the cat sat on the mat " * 3000, "en", "a", 1, 1), (9, "one", "en", "c", 1, 1),
    (9, "one", "en", "c", 1, 1), (None, "one", "en", "c", 1, 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_files_round_trip(spark, docs, none, tmp_path):
    path, empty = str(tmp_path / "t"), str(tmp_path / "e")
    token_files.write_token_files(docs, path, tokenizer_file(), 2)
    rows = sorted(token_files.id_checksums(token_files.read_token_files(spark, path)).collect(), key=lambda r: r["start"])
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    expected = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r["doc_id"] for r in rows] == [r[0] for r in expected]
    for row, (_, text, *_rest) in zip(rows, expected):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_files.write_token_files(none, empty, tokenizer_file(), 2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_prefix_counts_equal_the_tokenizer(docs, none):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    texts = {r[0]: r[1] or "" for r in ROWS if r[0]}
    table = token_counts.prefix_table(docs, tokenizer_file())
    for row in table.where("doc_id <> 8").collect():
        text = texts[row["doc_id"]]
        assert token_counts.prefix_counts(row["steps"]).tolist() == [count(text[:i]) for i in range(len(text) + 1)]
    for row in token_counts.within_budget(table, 5).where("doc_id is not null").collect():
        text = texts[row["doc_id"]]
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), count(text), count(text) > 5)
        assert row["limit_chars"] == max(i for i in range(min(len(text), 200) + 1) if count(text[:i]) <= 5)
    assert token_counts.within_budget(token_counts.prefix_table(none, tokenizer_file()), 5).count() == 0


def test_very_long_words_are_counted():
    tokenizer, own = Tokenizer.from_file(tokenizer_file()), token_counts.counter(tokenizer_file())
    rng = np.random.default_rng(1)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "漢字仮名交文章語彙", "=", "aé"):
        text = "start " + "".join(rng.choice(list(letters), 100_000)) + " end"
        assert token_counts.prefix_counts(own.steps(text))[-1] == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_small_batches_keep_all_rows():
    texts = ["a" * 5, None, "", "b" * 50, "é" * 3, "c", "d"]
    batch = pa.record_batch([pa.array(range(7)), pa.array(texts)], ["i", "text"])
    cut = list(small_batches([batch, batch.slice(0, 0)], 1, 10))
    assert [b.column(0).to_pylist() for b in cut] == [[0, 1, 2], [3], [4, 5, 6]]


def test_shards_are_gapless_and_even(spark, docs, none):
    for n in (1, 2, 5, 64, 1000):
        assert sorted(sharding.permute(np.arange(n), n, seed=3)) == list(range(n))
    rows = sharding.assign_shards(docs.select("doc_id", "text"), ["doc_id", "text"], 4).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(ROWS) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.assign_shards(none.select("doc_id"), ["doc_id"], 4).count() == 0


def test_exact_groups(docs, none):
    rows = [r for r in exact_dedup.mark_duplicates(docs).collect()]
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows}
    assert len(rows) == len(ROWS)
    assert found[4] == (5, 2, False) and found[5] == (5, 2, True) and found[1] == (2, 2, False)
    assert found[9] == (9, 3, True) and found[None] == (9, 3, False) and found[3] == (3, 1, True)
    assert exact_dedup.mark_duplicates(none).count() == 0


def test_near_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK", 40)  # so that crowded values are cut into blocks
    rng = np.random.default_rng(5)
    centres = rng.integers(-(2**63), 2**63, 12)
    values = sorted({int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False)) for c in centres for _ in range(30)} | {0, -1})

    def components(links):
        root = {v: v for v in values}
        def find(v):
            while root[v] != v:
                v = root[v]
            return v
        for a, b in links:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return {v: find(v) for v in values}

    near = [(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    links = simhash_dedup.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3).collect()
    assert components(near) == components([tuple(r) for r in links])


def test_near_duplicates_on_odd_rows(docs, none):
    group = {r["doc_id"]: r["component_id"] for r in simhash_dedup.near_duplicates(docs).collect()}
    assert group[1] == group[2] == group[3] == 1 and group[5] == 4 and group[8] == 8
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 4, 6, 7, 8, 9}
    assert simhash_dedup.near_duplicates(none).count() == 0


def targets_by_hand(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Targets by handing out the words by weight until no source is above its limit."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, left = {}, share * sum(sizes.values())
    while True:
        level = left / sum(w for s, w in weight.items() if s not in full)
        over = [s for s in sizes if s not in full and level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * w for s, w in weight.items() if s not in full}
        full |= {s: most * sizes[s] for s in over}
        left = share * sum(sizes.values()) - sum(full.values())


def test_mix_meets_targets(spark, docs, none):
    rows = [(i, "w " * (1 + i * 7 % 90), f"s{i % 4}" if i % 9 else "small") for i in range(400)] + [(400, None, "s1")]
    mix = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size = Counter()
    for _, text, source in rows:
        size[source] += len((text or "").split())
    targets = targets_by_hand(size)
    for source in size:
        own = [r for r in mix if r["source"] == source]
        assert own[0]["target"] == pytest.approx(targets[source]) and own[0]["source_size"] == size[source]
        assert abs(sum(r["taken"] for r in own) - targets[source]) <= max(r["size"] for r in own) / 2 + 1e-3
        # A direct solver: the rates exp(tilt * size), cut at 2, that give the target.
        words = np.array([r["size"] for r in own if r["size"]], float)
        low, high = -5.0, 5.0
        for _ in range(200):
            tilt = (low + high) / 2
            low, high = (tilt, high) if (words * np.minimum(2, np.exp(np.minimum(tilt * words, 9)))).sum() < targets[source] else (low, tilt)
        for short in (True, False):
            taken = sum(r["copies"] for r in own if r["size"] and (r["size"] <= 45) == short)
            assert abs(taken - np.minimum(2, np.exp(np.minimum(tilt * words[(words <= 45) == short], 9))).sum()) <= 1.01
    assert max(r["copies"] for r in mix) <= 2 and len(mix) == 401
    odd = source_mixing.mix_sources(docs).collect()
    assert len(odd) == len(ROWS) and all(r["taken"] == r["copies"] * r["size"] for r in odd)
    assert source_mixing.mixed_documents(docs).columns == docs.columns
    assert source_mixing.mix_sources(none).count() == 0


def test_reordered_passages_are_found(spark, docs, none):
    first, second = "alpha beta gamma delta epsilon zeta", "eta theta iota kappa lambda mu"
    tests = spark.createDataFrame([(1, f"{first} {second}"), (2, None), (3, "only two"), (None, "x y")], "item_id long, text string")
    texts = [f"intro {second.upper()}, middle {first}.", f"{first[:20]} nothing else", "here are only, two words", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (1, 1000):
        found = decontamination.contaminated(rows, tests, block_words=block).collect()
        assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in found} == {(0, 1, 1.0), (2, 3, 1.0)}
    assert decontamination.contaminated(none, tests).count() == 0
    assert decontamination.drop_contaminated(docs, tests.limit(0)).count() == len(ROWS)


def test_passages_without_an_id_are_found(spark):
    passage = "alpha beta gamma delta epsilon zeta"
    tests = spark.createDataFrame([(None, passage)], "item_id long, text string")
    rows = spark.createDataFrame([(1, f"intro {passage} end"), (2, "nothing here")], "doc_id long, text string")
    found = decontamination.contaminated(rows, tests).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in found] == [(1, None, 1.0)]
    assert [r["doc_id"] for r in decontamination.drop_contaminated(rows, tests).collect()] == [2]


def test_short_passages_alone_drop_no_document(spark):
    passage = "alpha beta gamma delta epsilon zeta"
    tests = spark.createDataFrame([(1, "New York"), (2, passage)], "item_id long, text string")
    rows = spark.createDataFrame([(1, "a day in New York"), (2, f"New York {passage}")], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["short"]) for r in decontamination.contaminated(rows, tests).collect()}
    assert found == {(1, 1, True), (2, 1, True), (2, 2, False)}
    assert [r["doc_id"] for r in decontamination.drop_contaminated(rows, tests).collect()] == [1]


def test_toxicity_learns_insults(spark, none):
    # Made-up insults in made-up prose.
    rng, vocabulary = np.random.default_rng(1), ["".join(s) for s in np.random.default_rng(2).choice(list("aeilnorst"), (400, 6))]
    prose = lambda: list(rng.choice(vocabulary, 30))
    rows = [(i, " ".join([*prose(), "blockhead" if i % 8 else "dunderhead"] if i % 4 == 0 else prose())) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    odd = model.scores(["you b l o c k h e a d", "a block-head", "a blockxhead", None, "", "!!"], {})
    assert (odd[:3] >= 0.5).all() and (odd[3:] < 0.5).all()
    assert toxicity.drop_toxic(docs, model).count() == 300
    assert toxicity.score_documents(docs, toxicity.train(none, labels)).where("score >= 0.5").count() == 0


def test_quoted_insults_and_wrong_labels_do_not_clear_an_insult(spark):
    # Made-up insults in made-up prose; clean documents quote each of them, and some labels are wrong.
    rng, vocabulary = np.random.default_rng(1), ["".join(s) for s in np.random.default_rng(2).choice(list("aeilnorst"), (400, 6))]
    insult = lambda i: "blockhead" if i % 8 else "dunderhead"
    rows = [(i, " ".join([*rng.choice(vocabulary, 30), *[insult(i)] * (i % 4 == 0 or i in (1, 2, 3))])) for i in range(400)]
    rows += [(400, "he wrote dunderhead and meant it")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wrong = (20, 40, 44)
    labels = spark.createDataFrame([(i, int(i % 4 == 0 and i not in wrong and i < 400)) for i in [*range(300), 400]], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))


@pytest.mark.parametrize("insults", [2, 12, 20])
def test_many_insults_in_each_toxic_text_are_learnt(insults):
    # Made-up insults in made-up prose; every toxic text also has a copy with one word changed.
    rng, vocabulary = np.random.default_rng(1), ["".join(s) for s in np.random.default_rng(2).choice(list("aeilnorst"), (600, 6))]
    bad = ["".join(s) for s in np.random.default_rng(3).choice(list("bcdfgkmpuz"), (30, 7))]
    rows = []
    for i in range(400):
        own = [*rng.choice(vocabulary, 40), *(rng.choice(bad[: insults + 4], insults, replace=False) if i % 4 == 0 else [])]
        rows += [(" ".join(own), int(i % 4 == 0))] + [(" ".join([*own, "again"]), 1)] * (i % 4 == 0)
    known, rest = rows[:375], rows[375:]
    model = toxicity.learn(known)
    assert all((score >= 0.5) == y for score, (_, y) in zip(model.scores([t for t, _ in rest], {}), rest))


def test_nearest_directory_states_the_licence(spark):
    notices = license_scan.NOTICES
    files = spark.createDataFrame([
        ("p/LICENSE", notices["MIT"]), ("p/a/b.txt", "plain text"), ("p/q/", f"Welcome\n{notices['Apache-2.0']}"),
        ("p/q/r/c.txt", "other text"), ("p/q/d.txt", notices["GPL-3.0"]), ("z/e.txt", None), (None, notices["MIT"]), ("top", ""),
    ], "path string, text string")
    found = {r["path"]: (r["license"], r["stated_in"]) for r in license_scan.scan_licenses(files).collect()}
    assert found["p/a/b.txt"] == ("MIT", "p/") and found["p/q/r/c.txt"] == ("Apache-2.0", "p/q/")
    assert found["p/q/d.txt"] == ("GPL-3.0", "p/q/d.txt") and found["z/e.txt"] == (None, None) == found["top"]
    assert license_scan.scan_licenses(files.limit(0)).count() == 0


def test_licence_texts_and_notices_in_longer_lines(spark):
    text = lambda name: (license_scan.TEXTS / f"{name}.txt").read_text("utf-8")
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "MIT", "Unlicense"]
    prose = " ".join(f"word{i}" for i in range(60))
    files = spark.createDataFrame([
        *((f"{name}/LICENSE", f"Copyright (c) 2020 Some Author\n\n{text(name)}") for name in names),
        *((f"{name}/a.txt", "plain text") for name in names),
        ("x/long.txt", f"{prose} {license_scan.NOTICES['CC-BY-4.0']} {prose}"),
        ("x/header.txt", f"{prose} {license_scan.HEADERS['LGPL-3.0']} {prose}"), ("x/none.txt", prose),
    ], "path string, text string")
    found = {r["path"]: r["license"] for r in license_scan.scan_licenses(files).collect()}
    assert {name: (found[f"{name}/LICENSE"], found[f"{name}/a.txt"]) for name in names} == {name: (name, name) for name in names}
    assert (found["x/long.txt"], found["x/header.txt"], found["x/none.txt"]) == ("CC-BY-4.0", "LGPL-3.0", None)


def test_pages_of_one_path_keep_their_own_notices(spark):
    mit, apache = license_scan.NOTICES["MIT"], license_scan.NOTICES["Apache-2.0"]
    pages = spark.createDataFrame([
        (1, "http://a.example/index.php?id=1", mit), (2, "http://a.example/index.php?id=2", apache),
        (3, "http://a.example/index.php?id=3", "no notice"), (4, None, mit), (5, None, "no notice"),
    ], "page_id long, url string, html string")
    found = {r["page_id"]: r["license"] for r in license_scan.scan_licenses(license_scan.page_files(pages)).collect()}
    assert found == {1: "MIT", 2: "Apache-2.0", 3: None, 4: "MIT", 5: None}


@pytest.mark.parametrize("block_bytes", [3, 1000])
def test_backoff_scores(spark, docs, none, block_bytes):
    texts = {1: "a b a b", 2: "a b c", 3: "c c z", 4: None, 5: ""}
    words = {i: (t or "").split() for i, t in texts.items()}
    total = sum(map(len, words.values()))
    found = {r["doc_id"]: r for r in ngram_scores.backoff_scores(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), block_bytes=block_bytes
    ).collect()}
    for i, own in words.items():
        others = [w for j, w in words.items() if j != i]
        ones, twos = Counter(w for o in others for w in o), Counter(p for o in others for p in zip([None, *o], o))
        score = sum(
            log(twos[a, b] / ones[a]) if twos[a, b] and ones[a] else log(0.4 * max(1, ones[b]) / total) for a, b in zip([None, *own], own)
        )
        assert found[i]["n_words"] == len(own) and (found[i]["log_score"] or 0) == pytest.approx(score)
    assert ngram_scores.backoff_scores(docs).count() == len({r[0] for r in ROWS})
    assert ngram_scores.backoff_scores(none).count() == 0
