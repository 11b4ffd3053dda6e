"""Parsing of ``tag:weight`` tokens and rendering of ranked tag lists.

A token is valid when it is ``tag:weight`` with optional trailing colons,
a tag without colons (possibly empty) and a weight of ASCII digits only.
``c:4:`` and ``:5`` are valid; ``g:``, ``h::3``, ``j:-1``, ``l:1.5``,
``m: 1`` and ``o:3 `` are not. ``\\z`` anchors the very end: ``$`` would
also accept a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"^([^:]*):([0-9]+):*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_key(tag: str | Column, weight: str | Column) -> Column:
    """Struct whose ascending order is weight descending, then tag ascending in code points."""
    w = _col(weight)
    return F.struct((-w).alias("neg"), _col(tag).alias("tag"), w.alias("weight"))


def render_ranked(ranked: str | Column) -> Column:
    """Render a sorted array of ``rank_key`` structs as ``tag;weight`` strings."""
    return F.transform(
        _col(ranked), lambda e: F.concat(e["tag"], F.lit(";"), e["weight"].cast("string"))
    )


def ranked_list(tag: str | Column, weight: str | Column, keep: Column | None = None) -> Column:
    """Aggregate: the group's ``tag;weight`` strings ranked by weight, then tag.

    ``keep`` filters the rows that contribute; an empty selection gives ``[]``.
    """
    key = rank_key(tag, weight)
    collected = F.collect_list(key if keep is None else F.when(keep, key))
    return render_ranked(F.sort_array(collected))
