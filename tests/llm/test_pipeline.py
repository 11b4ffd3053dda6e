"""The corpus pipeline from end to end, and stages on tables whose columns have unlucky names."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from profilesmith.llm import decontamination, simhash_dedup, source_mixing
from profilesmith.llm.jobs import tokenizer_file

LEAK = "the quick brown fox jumps over the lazy dog while seven wizards count their golden coins"


def test_pipeline_from_documents_to_token_files(spark, tmp_path):
    # Made-up prose; every eighth text holds a made-up insult, two texts are copies and one holds a test passage.
    rng, vocabulary = np.random.default_rng(1), ["".join(s) for s in np.random.default_rng(2).choice(list("aeilnorst"), (400, 6))]
    texts = [" ".join([*rng.choice(vocabulary, 30), *["blockhead"] * (i % 8 == 0)]) for i in range(320)]
    texts[1] = texts[2] = texts[3]
    texts[5] += " " + LEAK
    rows = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    save = lambda name, items, schema: spark.createDataFrame(items, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    save("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(i, 1, int(i % 8 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, LEAK)], "item_id long, text string")
    out = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    ids = {r["doc_id"] for r in out}
    assert not ids & {2, 3, 5, *range(0, 320, 8)} and len(ids) > 200
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    for row in out:
        assert row["start"] == start and row["token_ids"] == [*tokenizer.encode(texts[row["doc_id"]]).ids, 2]
        start += row["n_tokens"]


def test_stages_keep_columns_of_any_name(spark):
    names = ["id", "_id", "kept", "_kept", "found", "_found", "times", "copy", "_copies", "size", "copies"]
    rows = [(i, "some words " * (i + 1), "s", *names) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    tests = spark.createDataFrame([(1, LEAK)], "item_id long, text string")
    for result in (source_mixing.mixed_documents(docs), simhash_dedup.drop_near_duplicates(docs), decontamination.drop_contaminated(docs, tests)):
        assert result.columns == docs.columns and {tuple(r[3:]) for r in result.collect()} == {tuple(names)}
