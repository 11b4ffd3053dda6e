"""Search words of the interest log: which common word a rare spelling stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesmith.operators import tags
from profilesmith.session import shared_dir
from profilesmith.sources.interest_log import kept_lines, read_log_lines


def close_words(words: DataFrame, factor: int = 5, min_length: int = 5) -> DataFrame:
    """For each misspelt word of ``word, users``: the close word with most users, ties to the smallest.

    Words are close if one inserted, deleted or replaced letter turns one into
    the other. A word of ``min_length`` letters or more is misspelt if a close
    word has at least ``factor`` times its users. Close words share a form with
    at most one letter left out, so the join is on hashes of these forms, and
    only words with ``factor`` users or more enter it as corrections.
    """
    size = F.length("word")
    without = lambda i: F.xxhash64(F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, size)))
    forms = F.array_distinct(F.concat(F.array(F.xxhash64("word")), F.transform(F.sequence(F.lit(1), size), without)))
    keyed = lambda df: df.withColumn("form", F.explode(forms))
    rare = keyed(words.where(size >= min_length))
    common = keyed(words.where((size >= min_length - 1) & (F.col("users") >= factor))).select(
        "form", F.col("word").alias("correction"), F.col("users").alias("correction_users")
    )
    pairs = rare.join(common, "form").where(
        (F.col("correction_users") >= factor * F.col("users")) & (F.levenshtein("word", "correction", 1) == 1)
    )
    best = F.min(F.struct((-F.col("correction_users")).alias("n"), "correction"))
    return pairs.groupBy("word", "users").agg(best.alias("b")).select(
        "word", "users", F.col("b.correction").alias("correction"), (-F.col("b.n")).alias("correction_users")
    )


def search_word_corrections(spark: SparkSession, root: str, factor: int = 5) -> DataFrame:
    """Misspelt search words of the whole log, each with the common word it most likely stands for.

    Case and surplus spaces don't count; a word's users are its distinct
    accounts, and words seen only without an account are ignored.
    """
    kept = kept_lines(read_log_lines(spark, root)).where("user_pin <> ''")
    spelt = F.trim(F.regexp_replace(F.lower("tag"), " +", " ")).alias("word")
    holders = tags.valid_tokens(kept, ["user_pin"], ["search_word"]).select("user_pin", spelt).distinct()
    # Both sides of the search for close words use this list; without the checkpoint each would read the log.
    shared_dir(spark)
    return close_words(holders.groupBy("word").agg(F.count("*").alias("users")).checkpoint(), factor)
