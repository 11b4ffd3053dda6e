"""Exact top partners by shared members, with very widely shared members handled apart.

``shared(a, b)`` counts members common to keys ``a`` and ``b``. Counting it with
a self-join on the member forms every pair of keys inside each member's group,
which is quadratic in the member's degree. Members of degree above a
threshold ("heavy") are therefore kept out of the self-join:

* light members give exact partial counts ``light(a, b)`` through the join;
* each key's heavy members form a short sorted signature, and
  ``heavy(a, b)`` is the size of the intersection of two signatures;
* a key ``b`` that shares only heavy members with ``a`` has
  ``shared(a, b) = heavy(a, b)``, a value that depends on ``b``'s signature
  alone, so among such keys only the smallest ids of each signature group can
  reach ``a``'s top ``k``. Keys are numbered within their signature group (a
  distributed sort and index), and ``a`` joins exactly the first
  ``k + 1 + |candidates of a in that group|`` of them by (group, number).

No step forms all pairs inside a heavy member's group, and no group is sorted
in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilesmith.operators.ranking import top_k_per_group


def _numbered_within(groups: DataFrame, group: str, key: str) -> DataFrame:
    """``group, key, pos``: 1-based position of ``key`` in its group by ascending key.

    A global sort spreads every group over range partitions. Each row's index
    is its partition's offset (a running sum over one count per partition)
    plus its place inside the partition; subtracting the group's first index
    gives the position. Nothing is sorted or gathered per group.
    """
    ordered = groups.select(group, key).orderBy(group, key).withColumn("_id", F.monotonically_increasing_id())
    low_bits = (1 << 33) - 1
    parts = ordered.select(
        group,
        key,
        F.shiftright("_id", 33).alias("_p"),
        F.col("_id").bitwiseAND(F.lit(low_bits)).alias("_r"),
    ).checkpoint()
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("_p").agg(F.count("*").alias("_n")).select(
        "_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    indexed = parts.join(offsets, "_p").select(group, key, (F.col("_off") + F.col("_r")).alias("_idx"))
    starts = indexed.groupBy(group).agg(F.min("_idx").alias("_start"))
    return indexed.join(starts, group).select(group, key, (F.col("_idx") - F.col("_start") + 1).alias("pos"))


def top_partners(members: DataFrame, key: str, member: str, k: int, heavy_threshold: int = 1000) -> DataFrame:
    """Per ``key``: the ``k`` partners with most shared members (ties to the smaller partner).

    ``members`` holds distinct ``key, member`` rows. Returns ``key, rank,
    partner, shared, jaccard``.
    """
    m = members.select(F.col(key).alias("a"), F.col(member).alias("u")).distinct().checkpoint()
    degree = m.groupBy("u").agg(F.count("*").alias("deg"))
    heavy_users = degree.where(F.col("deg") > heavy_threshold).select("u")
    light = m.join(heavy_users, "u", "left_anti")
    heavy = m.join(heavy_users, "u", "left_semi")
    sizes = m.groupBy("a").agg(F.count("*").alias("n"))

    # Exact counts over light members: the only self-join.
    x, y = light.alias("x"), light.alias("y")
    light_pairs = (
        x.join(y, (F.col("x.u") == F.col("y.u")) & (F.col("x.a") != F.col("y.a")))
        .groupBy(F.col("x.a").alias("a"), F.col("y.a").alias("b"))
        .agg(F.count("*").alias("light"))
    )

    # Heavy signature of every key that has heavy members.
    sig = heavy.groupBy("a").agg(F.sort_array(F.collect_list("u")).alias("sig"))
    sig = sig.withColumn("sig_id", F.col("sig")).checkpoint()
    sig_a = sig.select("a", F.col("sig").alias("sig_a"))
    sig_b = sig.select(F.col("a").alias("b"), F.col("sig").alias("sig_b"), "sig_id")

    overlap = F.size(F.array_intersect(F.coalesce("sig_a", F.array()), F.coalesce("sig_b", F.array())))
    candidates = (
        light_pairs.join(sig_a, "a", "left")
        .join(sig_b, "b", "left")
        .select("a", "b", "sig_id", (F.col("light") + overlap).alias("shared"))
    )

    # Keys sharing only heavy members with a: the first few of each signature group.
    groups = sig.select("sig_id").distinct()
    group_members = groups.select("sig_id", F.explode("sig_id").alias("u"))
    reach = (
        heavy.join(group_members, "u")
        .groupBy("a", "sig_id")
        .agg(F.count("*").alias("o"))
    )
    in_group = candidates.where(F.col("sig_id").isNotNull()).groupBy("a", "sig_id").agg(
        F.count("*").alias("c")
    )
    wanted = reach.join(in_group, ["a", "sig_id"], "left").select(
        "a", "sig_id", "o", F.explode(F.sequence(F.lit(1), F.lit(k + 1) + F.coalesce("c", F.lit(0)))).alias("pos")
    )
    numbered = _numbered_within(sig.select("sig_id", F.col("a").alias("b")), "sig_id", "b")
    heavy_only = (
        wanted.join(numbered, ["sig_id", "pos"])
        .where(F.col("a") != F.col("b"))
        .join(candidates.select("a", "b"), ["a", "b"], "left_anti")
        .select("a", "b", F.col("o").alias("shared"))
    )

    scored = candidates.select("a", "b", "shared").unionByName(heavy_only)
    top = top_k_per_group(scored, ["a"], [F.desc("shared"), F.col("b")], k, spread_by=["b"])
    partner_sizes = sizes.select(F.col("a").alias("b"), F.col("n").alias("n_b"))
    out = top.join(sizes, "a").join(partner_sizes, "b").select(
        F.col("a").alias(key),
        "rank",
        F.col("b").alias("partner"),
        "shared",
        (F.col("shared") / (F.col("n") + F.col("n_b") - F.col("shared"))).alias("jaccard"),
    )
    return out
