"""Whitening of embeddings: uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilesmith.llm.common import stored
from profilesmith.llm.vectors import matrix

# A vector with more than this share of all rows is looked up by broadcast; so there are at most as many.
HOT_SHARE = 256
# Tasks that add up the sums of all others.
MERGERS = 8
# Components whose variance is smaller than this part of the largest are rounding errors.
FLAT = 1e-12


def summed(rows: DataFrame, entries: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``entries(vectors, weights)`` added up over ``vector, weight`` rows.

    Each task sends one row with its sums; ``MERGERS`` tasks add these up for the driver.
    """

    def add(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(np.array([0, len(total)], "i4"), pa.array(total))], ["sums"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(entries(matrix(b.column(0)), b.column(1).to_numpy()).ravel() for b in batches if b.num_rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(matrix(b.column(0)).sum(0) for b in batches if b.num_rows)

    schema = f"sums array<{kind}>"
    parts = rows.select("vector", "weight").mapInArrow(multiply, schema).repartition(MERGERS).mapInArrow(merge, schema)
    return np.sum([r["sums"] for r in parts.collect()], axis=0)


def covariance(rows: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The weighted covariance of ``vector, weight`` rows, centred before they are multiplied."""

    def products(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        x = centred(vectors)
        return x.T @ (x * weights[:, None])

    flat = summed(rows, products, "double")
    return flat.reshape(int(len(flat) ** 0.5), -1) / n


def whiten(vectors: DataFrame, components: int = 32, repeats_count: bool = True) -> DataFrame:
    """Every row of ``vec_id, vector`` (whole numbers) in terms of the strongest components of all.

    Columns: ``vec_id, component`` (from 1, by falling variance), ``n`` (vectors
    fitted), ``deviation`` (sum over dimensions of ``(n * x - sum of x)^2``;
    NULL beyond 64 bits), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error``, by how much the covariance of the
    result differs from the identity at most.

    Equal vectors are fitted once, weighted by their number, or by one if not
    ``repeats_count``; they are whitened once and then joined to their rows.
    Components without variance are left out, so a table of equal vectors, like
    an empty one, gives no rows. NULL vectors are left out, NULL or repeated ids
    are kept. Vectors must have one length.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where(F.col("vector").isNotNull())
    distinct = stored(rows.groupBy("vector").agg(F.count("*").alias("copies")))
    weighted = distinct.withColumn("weight", F.col("copies") if repeats_count else F.lit(1).cast("long"))
    total, n = weighted.agg(F.sum("copies"), F.sum("weight")).first()
    if not n:
        return spark.createDataFrame([], schema)
    sums = summed(weighted, lambda x, w: w @ x, "long")

    spread = lambda x: x * n - sums  # exact, and n times the distance from the mean
    variance, basis = np.linalg.eigh(covariance(weighted, lambda x: spread(x) / n, n))
    order = [i for i in np.argsort(-variance)[:components] if variance[i] > FLAT * variance.max()]
    if not order:
        return spark.createDataFrame([], schema)
    scaled = basis[:, order] / np.sqrt(variance[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = spread(matrix(batch.column(0)))
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            white = (apart / n) @ scaled
            offsets = np.arange(len(white) + 1, dtype="i4") * len(order)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), batch.column(2), pa.array((apart**2).sum(1), mask=~fits),
                    pa.ListArray.from_arrays(offsets, white.ravel()),
                ],
                ["vector", "copies", "weight", "deviation", "white"],
            )

    result = "vector array<long>, copies long, weight long, deviation long, white array<double>"
    white = stored(weighted.mapInArrow(project, result))
    check = white.select(F.col("white").alias("vector"), "weight")
    mean = summed(check, lambda x, w: w @ x, "double") / n
    error = float(np.abs(covariance(check, lambda x: x - mean, n) - np.eye(len(order))).max())

    hot = F.col("copies") * HOT_SHARE > total
    white = white.select("vector", "copies", "deviation", "white")
    frequent = F.broadcast(white.where(hot))  # fewer than HOT_SHARE rows
    joined = rows.join(frequent, "vector").unionByName(
        rows.join(F.broadcast(white.where(hot).select("vector")), "vector", "left_anti").join(white.where(~hot), "vector")
    )
    shares = F.array(*[F.lit(float(v)) for v in variance[order] / variance.sum()])
    return joined.select("vec_id", "deviation", F.posexplode("white").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
