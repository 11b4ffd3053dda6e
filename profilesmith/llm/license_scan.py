"""Licences of files, from their own notices or the nearest directory that states one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce
from math import ceil, log, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilesmith.llm.common import stored

# Short notices by which authors commonly state a licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
}
# Headers that the licences ask authors to put at the top of a file.
GNU_HEADER = (
    "This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} General Public "
    "License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-2.0": GNU_HEADER.format(what="program", name="", version="2"),
    "GPL-3.0": GNU_HEADER.format(what="program", name="", version="3"),
    "LGPL-2.1": GNU_HEADER.format(what="library", name="Lesser", version="2.1"),
    "LGPL-3.0": GNU_HEADER.format(what="library", name="Lesser", version="3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
# The full texts of licences, one file each.
TEXTS = Path(__file__).with_name("licenses")
TERM = r"[\p{L}\p{N}]+"
# Windows of a long template start at every sixteenth of its length.
STEPS = 16
# Files that speak for their directory: licence files, and the page of the directory itself.
DIRECTORY_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying|notice|index)?(\.\w+)?$"


def all_templates() -> list[tuple[str, str]]:
    """Licences with their short notices, standard headers and full texts."""
    return [*NOTICES.items(), *HEADERS.items(), *((p.stem, p.read_text("utf-8")) for p in sorted(TEXTS.glob("*.txt")))]


def terms(text: Column) -> Column:
    """The terms of a text in lower case, repeats included."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"))


def damped(count: Column) -> Column:
    """The weight of a term's count; common words of a long text do not drown the others."""
    return 1 + F.log(count)


def template_rows(templates: Iterable[tuple[str, str]], frequency: dict[str, int], n: int, least: float) -> list[tuple]:
    """``template, license, length, step, terms, weights, shared, anchors, offsets`` of each template.

    A text of similarity ``least`` has at least ``shared`` of the terms, and one
    of the ``anchors``: what is left of the template weighs too little without.
    ``offsets`` are the places where the anchors first occur in the template.
    """
    rows = []
    for number, (name, text) in enumerate(templates):
        found = re.findall(r"[^\W_]+", text.lower())
        weight = {t: (1 + log(c)) * (log((n + 1) / (frequency.get(t, 0) + 1)) + 1) for t, c in Counter(found).items()}
        norm = sqrt(sum(w * w for w in weight.values()))
        ranked = sorted(((w / norm, t) for t, w in weight.items()), reverse=True)
        mass, shared, anchors = 0.0, 0, 0
        for w, _ in ranked:
            shared += mass < least * least - 1e-9
            anchors += mass <= 1 - least * least + 1e-9
            mass += w * w
        kept = [t for _, t in ranked]
        rows.append((
            number, name, len(found), ceil(len(found) / STEPS) if len(found) > 4 * STEPS else 1, kept, [w for w, _ in ranked],
            shared, kept[:anchors], [found.index(t) for t in kept[:anchors]],
        ))
    return rows


def stated_licenses(files: DataFrame, templates: Iterable[tuple[str, str]], least: float) -> DataFrame:
    """``file, license, similarity`` of each ``file`` whose ``text`` holds something like one of the ``templates``.

    Compared are single lines, whole files, and windows of a template's length
    where its rarer terms occur. Similarity is the cosine of TF-IDF vectors; a
    term's weight follows from the number of files that have it, counted over
    all files. Of several templates the most similar one counts, then the first
    by name.
    """
    spark = files.sparkSession
    templates = list(templates)
    n = files.count()
    idf = F.log(F.lit(n + 1.0) / (F.col("files") + 1)) + 1
    frequency = stored(
        files.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("files"))
    )
    own = spark.createDataFrame([(t,) for t in {t for _, x in templates for t in re.findall(r"[^\W_]+", x.lower())}], "term string")
    # A few thousand terms, whatever the corpus.
    counts = {r["term"]: r["files"] for r in frequency.join(F.broadcast(own), "term").collect()}
    known = template_rows(templates, counts, n, least)
    table = F.broadcast(spark.createDataFrame(known, (
        "template int, license string, length int, step int, known array<string>, weights array<double>, "
        "shared int, anchors array<string>, offsets array<int>"
    )))
    anchors = F.array(*[F.lit(t) for t in sorted({t for row in known for t in row[7]})])
    similar = lambda part: F.size(F.array_intersect(part, "known")) >= F.col("shared")

    candidates = stored(
        files.select("file", "text", terms(F.col("text")).alias("all")).where(F.arrays_overlap("all", anchors))
        .join(table, similar("all") & F.arrays_overlap("all", "anchors"))
    )
    lines = (
        candidates.withColumn("part", F.explode(F.split("text", r"[\r\n]+"))).withColumn("part", terms(F.col("part")))
    )
    places = F.map_from_arrays("anchors", "offsets")
    start = lambda word, i: F.greatest(F.lit(0), F.floor((i - F.try_element_at(places, word)) / F.col("step")) * F.col("step")).cast("int")
    starts = F.array_distinct(F.transform(
        F.filter(F.transform("all", lambda word, i: F.struct(word.alias("word"), i.alias("i"))), lambda x: F.array_contains("anchors", x["word"])),
        lambda x: start(x["word"], x["i"]),
    ))
    windows = candidates.withColumn("start", F.explode(starts)).withColumn("part", F.expr("slice(all, start + 1, length)"))
    whole = candidates.where(F.size("all") <= 2 * F.col("length")).withColumn("part", F.col("all"))
    columns = ["file", "template", "part"]
    parts = stored(
        reduce(DataFrame.unionByName, [x.where(similar("part")).select(columns) for x in (lines, windows, whole)])
        .withColumn("id", F.monotonically_increasing_id())
    )
    vectors = (
        parts.select("id", "template", F.explode("part").alias("term")).groupBy("id", "template", "term").agg(damped(F.count("*")).alias("tf"))
        .join(frequency, "term").withColumn("w", F.col("tf") * idf)
    )
    weights = F.broadcast(spark.createDataFrame(
        [(row[0], t, w) for row in known for t, w in zip(row[4], row[5])], "template int, term string, weight double"
    ))
    similarity = F.round(F.sum(F.col("w") * F.coalesce("weight", F.lit(0.0))) / F.sqrt(F.sum(F.col("w") * F.col("w"))), 6)
    scored = vectors.join(weights, ["template", "term"], "left").groupBy("id").agg(similarity.alias("similarity"))
    best = F.min(F.struct((-F.col("similarity")).alias("s"), "license"))
    return (
        parts.select("id", "file", "template").join(scored.where(F.col("similarity") >= least), "id")
        .join(table.select("template", "license"), "template")
        .groupBy("file").agg(best.alias("best"))
        .select("file", "best.license", (-F.col("best.s")).alias("similarity"))
    )


def ancestors(path: Column) -> Column:
    """The directories above ``path``, each ending in a slash, outermost first."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))


def scan_licenses(files: DataFrame, templates: Iterable[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """The licence of every file: the columns of ``files`` but its text, and ``license, similarity, stated_in``.

    ``files`` has ``path`` and ``text``, and may have more columns that tell
    apart files of one path, such as ``query`` for pages. A file's own notice
    counts first. Other files take the licence of the nearest directory above
    them whose licence file or index page states one; ``stated_in`` names that
    directory, or the file itself. Pages with a query do not speak for their
    directory. Files without either have NULL in all three. Rows that agree in
    all columns but the text are one file; a NULL path inherits nothing.
    """
    own = [c for c in files.columns if c != "text"]
    files = files.select(F.struct(*own).alias("file"), "text")
    stated = stored(stated_licenses(files, all_templates() if templates is None else templates, least))
    path = F.col("file.path")
    speaks = path.rlike(DIRECTORY_FILE) & path.contains("/")
    if "query" in own:
        speaks &= F.col("file.query").isNull()
    of_directory = (
        stated.where(speaks)
        .groupBy(F.regexp_replace(path, r"[^/]*$", "").alias("directory"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("found"))
    )
    every = files.select("file").distinct()
    inherited = (
        every.join(stated, "file", "left_anti").select(path.alias("path")).where(F.col("path").contains("/")).distinct()
        .select("path", F.explode(ancestors(F.col("path"))).alias("directory"))
        .join(of_directory, "directory")
        .groupBy("path")
        .agg(F.max_by(F.struct("found.license", (-F.col("found.s")).alias("similarity"), F.col("directory").alias("stated_in")), F.length("directory")).alias("from"))
    )
    found = F.when(F.col("license").isNotNull(), F.struct("license", "similarity", path.alias("stated_in"))).otherwise(F.col("from"))
    return (
        every.join(stated, "file", "left").withColumn("path", path).join(inherited, "path", "left")
        .select("file", found.alias("found")).select("file.*", "found.*")
    )


def page_files(pages: DataFrame) -> DataFrame:
    """Web pages as files: the path is the address without scheme, query and fragment."""
    path = F.regexp_replace(F.regexp_replace("url", r"[?#].*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    query = F.regexp_extract("url", r"^[^?#]*\?([^#]+)", 1)
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", "\n"), r"<[^>]*>", "\n")
    return pages.select("page_id", path.alias("path"), F.nullif(query, F.lit("")).alias("query"), text.alias("text"))
