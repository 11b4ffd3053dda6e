"""Tag tokens of the interest log: explode, validate, sum and rank.

The seven tag fields of a kept line each hold ``tag:weight,tag:weight``.
Every comma piece becomes one row, so all later work is ordinary grouping
that Spark aggregates partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilesmith.config import DIMENSIONS
from profilesmith.functions.tokens import TOKEN_PATTERN, rank_key, render_ranked


def field_rows(kept: DataFrame, keys: Sequence[str], dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """One row per line and tag field: keys, dim and the unsplit ``field``."""
    fields = [F.struct(F.lit(d).alias("dim"), F.col(d).alias("field")) for d in dims]
    return kept.select(*keys, F.inline(F.array(*fields)))


def token_partitions(lines: DataFrame) -> int:
    """Partitions for the tokens of ``lines``: eight for each one read, and at least the session's number.

    Sums per tag take many times the space of the compressed lines, so a fixed
    number of partitions would let the memory of a task grow with the log.
    """
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), 8 * lines.rdd.getNumPartitions())


def gathered_fields(kept: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The rows of :func:`field_rows` with those of one key and dimension in one partition.

    Fields travel unsplit, which takes a fraction of the space of their tokens,
    and every later grouping by key, dimension and more needs no further shuffle.
    The number of partitions follows the input, see :func:`token_partitions`.
    """
    return field_rows(kept, [*keys, *carry], dims).repartition(token_partitions(kept), *keys, "dim")


def _tokens(fields: DataFrame) -> DataFrame:
    """Every comma piece of ``field`` as ``token``, beside the other columns."""
    others = [c for c in fields.columns if c != "field"]
    return fields.select(*others, F.explode(F.split("field", ",")).alias("token"))


def parse_tokens(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Add ``valid``, ``tag`` and ``weight`` to rows holding a ``token``.

    One regular-expression test decides validity; the parts of a valid token
    are then cut at its first two colons, which is cheaper than extracting
    regex groups. ``tag`` and ``weight`` are NULL for an invalid token; a valid
    weight beyond 64 bits raises an error instead of going missing.
    """
    tok = F.col(token)
    valid = F.coalesce(tok.rlike(TOKEN_PATTERN), F.lit(False))
    weight_text = F.substring_index(F.substring_index(tok, ":", 2), ":", -1)
    too_large = F.raise_error(F.concat(F.lit("tag weight beyond 64 bits: "), tok)).cast("long")
    return (
        tokens.withColumn("valid", valid)
        .withColumn("tag", F.when(F.col("valid"), F.substring_index(tok, ":", 1)))
        .withColumn("weight", F.when(F.col("valid"), F.coalesce(weight_text.try_cast("long"), too_large)))
    )


def all_tokens(kept: DataFrame, keys: Sequence[str], dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Every non-empty comma piece of the tag fields, parsed: keys, dim, token, valid, tag, weight."""
    return parse_tokens(_tokens(field_rows(kept, keys, dims)).where(F.col("token") != ""))


def valid_tokens(kept: DataFrame, keys: Sequence[str], dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Valid tokens only: keys, dim, tag, weight."""
    return _valid(field_rows(kept, keys, dims)).select(*keys, "dim", "tag", "weight")


def _valid(fields: DataFrame) -> DataFrame:
    """The valid tokens of ``field`` as ``tag`` and ``weight``, beside the other columns."""
    return parse_tokens(_tokens(fields.where(F.col("field") != ""))).where("valid").drop("valid", "token")


def tag_sums(
    kept: DataFrame,
    keys: Sequence[str],
    dims: Sequence[str] = DIMENSIONS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Summed weight and token count per keys, dim and tag.

    Columns named in ``within`` divide the sums further, while the rows of one
    key and dimension stay in one partition.
    """
    return (
        _valid(gathered_fields(kept, keys, within, dims))
        .groupBy(*within, *keys, "dim", "tag")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("tokens"))
    )


def windowed_tag_sums(
    kept: DataFrame,
    keys: Sequence[str],
    windows: Sequence[tuple[str, Column | None]],
    dims: Sequence[str] = DIMENSIONS,
    markers: bool = True,
) -> DataFrame:
    """Per keys, dim and tag: one summed weight per window, plus line presence.

    ``windows`` pairs an output name with a row predicate (None for every row).
    A window's sum is NULL when the tag has no valid token in it, because 0 is a
    real sum. With ``markers`` the flags ``seen_<window>`` say whether a group has
    any line in that window, and fields without valid tokens count under a NULL
    tag, so that every key with a line has rows in each dimension.
    """
    inside = {name: f"_in_{name}" for name, _ in windows}
    flags = {inside[name]: F.lit(True) if pred is None else pred for name, pred in windows}
    fields = gathered_fields(kept.withColumns(flags), keys, list(flags), dims)
    parsed = parse_tokens(_tokens(fields)) if markers else _valid(fields)
    aggs = [F.sum(F.when(F.col(inside[name]), F.col("weight"))).alias(f"w_{name}") for name in inside]
    if markers:
        aggs += [F.max(inside[name]).alias(f"seen_{name}") for name in inside]
    return parsed.groupBy(*keys, "dim", "tag").agg(*aggs)


def rank_windows(sums: DataFrame, keys: Sequence[str], windows: Sequence[str]) -> DataFrame:
    """Per keys and dim: the ranked ``tag;weight`` list of each window and its presence flag.

    Grouping by dimension as well as key spreads one very active key over
    seven tasks instead of one. Each tag is collected once for all windows.
    """
    entry = F.when(F.col("tag").isNotNull(), F.struct("tag", *[f"w_{name}" for name in windows]))
    seen = [F.max(f"seen_{name}").alias(f"seen_{name}") for name in windows]
    grouped = sums.groupBy(*keys, "dim").agg(F.collect_list(entry).alias("_tags"), *seen)

    def ranked(w: str) -> Column:
        shown = F.filter("_tags", lambda e: e[w].isNotNull())
        return render_ranked(F.sort_array(F.transform(shown, lambda e: rank_key(e["tag"], e[w]))))

    return grouped.select(
        *keys, "dim", *[ranked(f"w_{name}").alias(f"r_{name}") for name in windows], *[f"seen_{name}" for name in windows]
    )


def merge_weighted_tags(kept: DataFrame, keys: Sequence[str] = ("user_pin",)) -> DataFrame:
    """Ranked summed tags per key and dimension over all given lines.

    Every key with a line gets all seven dimensions; a dimension without a
    valid token gives ``[]``.
    """
    sums = windowed_tag_sums(kept, keys, [("all", None)])
    return rank_windows(sums, keys, ["all"]).select(
        *keys, "dim", F.col("r_all").alias("tags")
    )
