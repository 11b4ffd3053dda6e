"""Reproducible shuffles into shards from a keyed permutation of row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilesmith.llm.common import number_rows

ROUNDS = 6


def _mix(half: np.ndarray, key: int) -> np.ndarray:
    """A well-mixed 64-bit value of each half and the round's key."""
    x = half + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # SplitMix64's constants
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The places of row ``numbers`` in a shuffle of ``0 .. n-1``.

    A Feistel network permutes the smallest even number of bits that holds
    ``n``; a value outside the range walks on along its cycle until it falls
    inside, which keeps the map one-to-one.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [(seed * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % 2**64 for r in range(1, ROUNDS + 1)]
    out = np.array(numbers, dtype=np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def shuffled_place(number: Column, n: int, seed: int) -> Column:
    """The place of row ``number`` in the shuffle of ``n`` rows that ``seed`` names."""

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return place(number)


def assign_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows``; shard sizes differ by one row at most.

    Rows are numbered in ascending ``order``, the numbers are shuffled, and
    place ``p`` goes to shard ``p % shards`` and slot ``p // shards``. So any
    row's shard and slot follow from its number, the row count and the seed
    alone. Rows equal in every ordering column are interchangeable; an empty
    table gives an empty result.
    """
    numbered = number_rows(rows, *order, number="_number")
    place = shuffled_place(F.col("_number"), numbered.count(), seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards))
        .drop("_number", "_place")
    )
