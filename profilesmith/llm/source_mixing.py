"""Mixing the sources of a corpus to target shares of its words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilesmith.llm.common import WORD_PATTERN, free_name, number_rows, stored

# Buckets that the documents of one source and length are numbered in.
BUCKETS = 64


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the words of every whole text, 0 for NULL."""
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN)), F.lit(0))
    return docs.select("doc_id", "source", size.cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most: float) -> DataFrame:
    """``source, source_size, target`` with the words that the mix should take of each source.

    Sources in code-point order, NULL last, have the ``weights`` in turn and
    share ``total_share`` times all words. No target exceeds ``most`` times its
    source; what is over goes to the other sources by weight, until none is.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(by_source.withColumn("_null", F.col("source").isNull()), "_null", "source", number="_turn")
    turn = F.array(*[F.lit(float(w)) for w in weights])[F.pmod("_turn", F.lit(len(weights))).cast("int")]
    weighted = numbered.select("source", "source_size", turn.alias("weight"))
    full = most * F.col("source_size")
    # Words per unit of weight; it only grows, and stands still once no further source is full.
    level, before = 0.0, None
    while level != before:
        before = level
        open_to_more = full > before * F.col("weight")
        row = weighted.agg(
            F.sum("source_size"), F.sum(F.when(~open_to_more, full)), F.sum(F.when(open_to_more, F.col("weight")))
        ).first()
        if row[2]:
            level = max(level, (total_share * row[0] - (row[1] or 0.0)) / row[2])
    return weighted.select("source", "source_size", F.least(full, level * F.col("weight")).alias("target"))


def rate(tilt: Column, size: Column, most: float) -> Column:
    """Copies of a document of ``size`` words in expectation: exponential in its size, and at most ``most``."""
    return F.least(F.lit(float(most)), F.exp(tilt * size))


def balanced_tilts(lengths: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-7) -> DataFrame:
    """Add ``tilt`` to ``targets``, such that each source's documents come to its target in expectation.

    Entropy balancing keeps the mix as close to the corpus as the targets allow:
    a document of ``size`` words is taken ``exp(tilt * size)`` times, and at most
    ``most`` times. The tilts minimise the convex dual. Newton's method runs on all
    sources at once; each round sums words and slopes over the documents, given by
    ``lengths`` with the number ``n`` of those of each ``source`` and ``size``. A
    step that leaves the interval known to hold the tilt goes to its middle.
    """
    share = F.col("target") / F.col("source_size")
    grows = F.col("target") > F.col("source_size")
    state = stored(targets.where("source_size > 0").select(
        F.col("source").alias("_source"), "target",
        F.when(share >= most * (1 - tolerance), F.log(F.lit(float(most)))).otherwise(0.0).alias("tilt"),
        F.when(grows, F.lit(0.0)).otherwise(F.log(share)).alias("low"),
        F.when(grows, F.log(F.lit(float(most)))).otherwise(0.0).alias("high"),
    ))
    grown = F.exp(F.col("tilt") * F.col("size"))
    words, own = F.col("n") * F.col("size"), ["_source", "target", "tilt", "low", "high"]
    while True:
        sums = stored(
            lengths.join(state, F.col("source").eqNullSafe(F.col("_source"))).groupBy(*own).agg(
                (F.sum(words * rate(F.col("tilt"), F.col("size"), most)) - F.col("target")).alias("over"),
                F.sum(F.when(grown < most, words * F.col("size") * grown)).alias("slope"),
            )
        )
        missed = F.abs("over") > tolerance * F.col("target")
        if not sums.where(missed).limit(1).count():
            break
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.col("over") / F.col("slope")
        inside = (step > low) & (step < high)
        tilt = F.when(~missed, F.col("tilt")).when(inside, step).otherwise((low + high) / 2)
        state = sums.select("_source", "target", tilt.alias("tilt"), low.alias("low"), high.alias("high"))
    tilts = sums.select("_source", "tilt")
    return targets.join(tilts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0.0, ["tilt"])


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, most_copies: int = 2
) -> DataFrame:
    """Every document with the copies that a mix of the sources takes of it.

    Columns: ``doc_id, source, size, source_size, target, copies, taken``, the
    last in words. Rates come from entropy balancing (:func:`balanced_tilts`), so
    sources that shrink keep more of their short documents and sources that grow
    repeat their long ones. Rates are rounded down or up: with a source's documents
    in falling length, each takes one copy more where the sum of the parts so far
    passes a half. So the words differ from the target by half of the longest
    document at most, and none is taken more than ``most_copies`` times. The order
    of documents of one length follows a hash of their ids, so reruns agree.
    NULL and empty texts have size 0 and are taken once.
    """
    sizes = stored(document_sizes(docs).withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))))
    counts = stored(sizes.groupBy("source", "size", "_bucket").agg(F.count("*").alias("n")))
    lengths = stored(counts.groupBy("source", "size").agg(F.sum("n").alias("n")))
    targets = balanced_tilts(lengths.where("size > 0"), stored(source_targets(sizes, weights, total_share, most_copies)), most_copies)

    wanted = F.round(rate(F.col("tilt"), F.col("size"), most_copies), 9)
    # One row for each length that occurs in a source, however many documents have it.
    longer = Window.partitionBy("source").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    rates = (
        lengths.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("base", F.floor(wanted)).withColumn("part", wanted - F.col("base"))
        .withColumn("before", F.coalesce(F.sum(F.col("part") * F.col("n")).over(longer), F.lit(0.0)))
        .select("_source", F.col("size").alias("_size"), "source_size", "target", "base", "part", "before")
    )
    earlier = Window.partitionBy("source", "size").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(rates, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
        .select("_source", "_size", F.col("_bucket").alias("_b"), "first", "source_size", "target", "base", "part", "before")
    )
    place = F.row_number().over(Window.partitionBy("source", "size", "_bucket").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    passed = lambda documents: F.floor(F.col("before") + F.col("part") * documents + 0.5)
    last = F.col("first") + F.col("place")
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("_bucket") == F.col("_b"))
    copies = F.col("base") + passed(last) - passed(last - 1)
    return (
        sizes.withColumn("place", place).join(cells, same)
        .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Rows that repeat an id are taken equally often.
    """
    key, times, copy = (free_name(docs, name) for name in ("id", "times", "copy"))
    copies = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").cast("int").alias(times))
    repeated = docs.join(copies, F.col("doc_id").eqNullSafe(F.col(key)))
    return repeated.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)
