"""Exact duplicates by full text, safe for groups that hold much of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilesmith.llm.common import ascii_lower


def exact_groups(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per distinct text: ``text_sha256, keep_id, group_size``.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty. The largest ``doc_id`` of a group stays. Copies combine in three
    steps, each grouping by the whole text and not just its digest: inside each
    input partition before any shuffle, then per digest and salt, then over the
    salts. A group of any size so reaches its last task as ``salts`` rows.
    """
    text = ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    salt = F.pmod(F.spark_partition_id(), F.lit(salts))
    per_salt = (
        docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), text.alias("text"), salt.alias("salt"))
        .groupBy("text_sha256", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    )
    return (
        per_salt.groupBy("text_sha256", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .drop("text")
    )


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays for its text.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``. Repeated rows
    are all returned; a group whose ids are all NULL keeps its rows.
    """
    text = ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    members = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"))
    return members.join(exact_groups(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
