"""Operators over the daily user profile snapshots and the input tables themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilesmith.config import ATTRIBUTES
from profilesmith.functions.attributes import first_value


def input_stats(df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Per ``dt``: rows, distinct whole rows and rows with a NULL in any of ``keys``."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    # Whole-row duplicates collapse in a first aggregation that keeps their multiplicity.
    grouped = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return grouped.groupBy("dt").agg(
        F.lit(name).alias("input"),
        F.sum("_n").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(null_key, F.col("_n")).otherwise(0)).alias("null_key_rows"),
    ).select("input", "dt", "rows", "distinct_rows", "null_key_rows")


def attribute_coverage(user_profile: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Per snapshot day and attribute: completeness and cleanliness counts."""
    long = user_profile.select("dt", *attrs).unpivot(["dt"], list(attrs), "attribute", "s")
    arr = F.col("s").getField("value")
    first = F.get(arr, 0)
    present = F.col("s").isNotNull()
    non_empty = present & arr.isNotNull() & (F.size(arr) > 0)
    return long.groupBy("dt", "attribute").agg(
        F.count("*").alias("rows"),
        F.count_if(~present).alias("null_struct"),
        F.count_if(present & (arr.isNull() | (F.size(arr) == 0))).alias("empty_array"),
        F.count_if(present & arr.isNotNull() & (F.size(arr) >= 2)).alias("multi_value"),
        F.count_if(non_empty & first.isNull()).alias("null_first"),
        F.countDistinct(first).alias("distinct_first"),
    )


def latest_snapshot(user_profile: DataFrame, as_of: str) -> DataFrame:
    """Each user's rows of their latest day on or before ``as_of``; exact repeats collapse."""
    rows = user_profile.where(F.col("user_pin").isNotNull() & (F.col("dt") <= as_of))
    latest = F.max("dt").over(Window.partitionBy("user_pin"))
    return (
        rows.withColumn("_latest", latest)
        .where(F.col("dt") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
    )


def value_sets(user_profile: DataFrame, day: str, prev: str, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Per user and attribute: sorted sets of first values on ``prev`` and ``day`` (NULL first).

    A NULL value is kept in the set by wrapping it in a struct, which
    ``collect_set`` does not drop.
    """
    firsts = user_profile.where(F.col("dt").isin(day, prev)).select(
        "user_pin", "dt", *[first_value(a).alias(a) for a in attrs]
    )
    long = firsts.unpivot(["user_pin", "dt"], list(attrs), "attribute", "value")
    wrapped = F.struct(F.col("value").alias("v"))

    def collected(d: str):
        return F.transform(
            F.sort_array(F.collect_set(F.when(F.col("dt") == d, wrapped))), lambda e: e["v"]
        )

    return long.groupBy("user_pin", "attribute").agg(
        collected(prev).alias("prev_values"), collected(day).alias("new_values")
    )


def changed_values(user_profile: DataFrame, day: str, prev: str) -> DataFrame:
    """Attributes whose value set differs between ``prev`` and ``day``, for users present on both."""
    sets = value_sets(user_profile, day, prev)
    return sets.where(
        (F.size("prev_values") > 0)
        & (F.size("new_values") > 0)
        & (F.col("prev_values") != F.col("new_values"))
    )
