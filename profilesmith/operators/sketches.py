"""Approximate aggregates: distinct counts, quantiles, heavy hitters and set similarity.

Each one keeps a bounded summary per group and merges summaries across
tasks, so no group's raw values are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def decimal_value(text: str | Column) -> Column:
    """A decimal number written as is (no spaces, no exponent), else NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(DECIMAL_TEXT), col.cast("double"))


def heavy_hitters(
    df: DataFrame, item: str, weight: str, capacity: int = 4000, keep: int = 100
) -> DataFrame:
    """Weighted Misra-Gries summary of ``item``: candidates with estimated total weight.

    Every task folds its rows into at most ``capacity`` counters (pandas over
    Arrow batches); summaries are then merged by one more pruning step. An
    estimate undercounts the true weight by at most ``N / capacity`` where ``N``
    is the total weight, and every item heavier than that bound is kept.
    Returns the ``keep`` heaviest estimates as ``item, weight_est``.
    """

    def prune(counts: pd.Series) -> pd.Series:
        if len(counts) <= capacity:
            return counts
        cut = counts.nlargest(capacity + 1).iloc[-1]
        counts = counts - cut
        return counts[counts > 0]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="float64")
        for batch in batches:
            part = batch.groupby(item, sort=False)[weight].sum().astype("float64")
            summary = prune(summary.add(part, fill_value=0.0))
        yield pd.DataFrame({item: summary.index.astype(object), "weight_est": summary.values})

    schema = f"`{item}` string, weight_est double"
    local = df.select(item, F.col(weight).cast("double").alias(weight)).mapInPandas(summarise, schema)
    # Merging summaries: add counters per item, then subtract the (capacity+1)-th
    # largest counter; the cut is one number read by the driver.
    merged = local.groupBy(item).agg(F.sum("weight_est").alias("weight_est"))
    top = merged.orderBy(F.desc("weight_est")).limit(capacity + 1)
    row = top.agg(F.count("*").alias("n"), F.min("weight_est").alias("low")).first()
    cut = row["low"] if row["n"] > capacity else 0.0
    pruned = merged.select(item, (F.col("weight_est") - F.lit(cut)).alias("weight_est")).where(
        F.col("weight_est") > 0
    )
    return pruned.orderBy(F.desc("weight_est"), item).limit(keep)


def minhash_signatures(members: DataFrame, key: str, member: str, hashes: int = 256) -> DataFrame:
    """Per ``key``: the minimum of ``hashes`` seeded hashes over its distinct members.

    ``min`` is partially aggregated, so a large set never has to be gathered.
    """
    h = [F.min(F.xxhash64(F.lit(i), F.col(member))).alias(f"h{i}") for i in range(hashes)]
    mins = members.groupBy(key).agg(*h)
    return mins.select(key, F.array(*[F.col(f"h{i}") for i in range(hashes)]).alias("sig"))


def lsh_candidates(signatures: DataFrame, key: str, bands: int, rows: int) -> DataFrame:
    """Pairs of keys that agree on every row of at least one band (each pair once, a < b)."""
    banded = signatures.select(
        key,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)),
            )
        ).alias("band", "bucket"),
    )
    left = banded.alias("l")
    right = banded.alias("r")
    pairs = left.join(
        right,
        (F.col("l.band") == F.col("r.band"))
        & (F.col("l.bucket") == F.col("r.bucket"))
        & (F.col(f"l.{key}") < F.col(f"r.{key}")),
    )
    return pairs.select(F.col(f"l.{key}").alias("a"), F.col(f"r.{key}").alias("b")).distinct()


def exact_overlap(candidates: DataFrame, members: DataFrame, key: str, member: str) -> DataFrame:
    """Exact shared members and Jaccard similarity of candidate pairs ``a, b``.

    Only the candidates' own members are joined, so the work grows with the
    candidates' audience sizes, never with all pairs inside a member's group.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("size"))
    left = candidates.join(members.withColumnRenamed(key, "a"), "a")
    shared = left.join(members.withColumnRenamed(key, "b"), ["b", member]).groupBy("a", "b").agg(
        F.count("*").alias("shared")
    )
    full = (
        candidates.join(shared, ["a", "b"], "left")
        .join(sizes.withColumnRenamed(key, "a").withColumnRenamed("size", "size_a"), "a")
        .join(sizes.withColumnRenamed(key, "b").withColumnRenamed("size", "size_b"), "b")
    )
    shared_n = F.coalesce(F.col("shared"), F.lit(0))
    return full.select(
        "a",
        "b",
        shared_n.alias("shared"),
        (shared_n / (F.col("size_a") + F.col("size_b") - shared_n)).alias("jaccard"),
    )
