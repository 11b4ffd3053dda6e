"""Interest profiles: ranked tag weights per key over trailing horizons.

One scan of the longest window serves every horizon: each row carries one
flag per horizon, sums are conditional, and presence in a horizon comes from
marker rows, so no per-horizon join is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilesmith.config import ABSENT_MARKER, HORIZONS, PROFILE_DIMENSIONS
from profilesmith.functions.dates import in_window, shift_day
from profilesmith.operators.tags import rank_windows, windowed_tag_sums
from profilesmith.sources.interest_log import kept_lines


def profile_column(horizon: str, dim: str) -> str:
    return f"{horizon}_{dim}"


def horizon_predicates(as_of: str, horizons: Sequence[tuple[str, int]] = HORIZONS) -> list[tuple[str, Column]]:
    """``(name, dt within the horizon)`` for each horizon ending at ``as_of``."""
    return [(name, F.col("dt").between(shift_day(as_of, -n), as_of)) for name, n in horizons]


def window_lines(lines: DataFrame, as_of: str, lookback: int, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Kept nine-field lines with ``dt`` in ``as_of - lookback .. as_of``.

    The day filter runs on the raw rows so it reaches the scan.
    """
    return kept_lines(lines.where(in_window(as_of, lookback)), keep=keep)


def interest_profile(
    kept: DataFrame,
    as_of: str,
    keys: Sequence[str] = ("user_pin",),
    horizons: Sequence[tuple[str, int]] = HORIZONS,
    dims: Sequence[str] = PROFILE_DIMENSIONS,
    name: Callable[[str, str], str] = profile_column,
    absent: bool = True,
) -> DataFrame:
    """One row per key with a kept line; one ranked array per horizon and dimension.

    ``kept`` must already be limited to the longest horizon. A horizon without
    the key's lines holds ``['-1']`` in all its columns when ``absent`` is set;
    lines without valid tokens give ``[]``.
    """
    windows = horizon_predicates(as_of, horizons)
    sums = windowed_tag_sums(kept, keys, windows)
    return profile_from_sums(sums, keys, [h for h, _ in horizons], dims, name, absent)


def profile_from_sums(
    sums: DataFrame,
    keys: Sequence[str],
    names: Sequence[str],
    dims: Sequence[str] = PROFILE_DIMENSIONS,
    name: Callable[[str, str], str] = profile_column,
    absent: bool = True,
) -> DataFrame:
    """Wide profile from per (keys, dim, tag) window sums and presence markers.

    ``sums`` has ``w_<window>`` sums and ``seen_<window>`` flags as produced by
    :func:`windowed_tag_sums`; rows that only mark presence carry a NULL tag. A
    dimension without ranked tags comes out as ``[]``.
    """
    gathered = _by_key(rank_windows(sums, keys, names), keys, names)
    cols = [c for h in names for c in _lists(h, dims, lambda d: name(h, d), absent)]
    return gathered.select(*keys, *cols)


def _by_key(ranked: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per key with the ranked lists of its dimensions in ``_dims``, and its presence flags.

    Rows with a NULL ``dim`` only mark presence.
    """
    # Tags hold no comma, so lists travel to their key's row as short texts.
    joined = {f"r_{h}": F.array_join(f"r_{h}", ",") for h in names}
    # At most one entry per dimension is gathered per key; collect_list keeps
    # this a hash aggregation where first() over arrays would need a sort.
    entries = F.collect_list(F.struct("dim", *[F.col(f"r_{h}") for h in names]))
    return ranked.withColumns(joined).groupBy(*keys).agg(
        *[F.max(f"seen_{h}").alias(f"seen_{h}") for h in names], entries.alias("_dims")
    )


def _lists(h: str, dims: Sequence[str], name: Callable[[str], str], absent: bool) -> list[Column]:
    """The ranked arrays of window ``h`` from the rows of :func:`_by_key`, one column per dimension."""
    empty = F.array().cast("array<string>")
    cols = []
    for d in dims:
        text = F.get(F.filter("_dims", lambda e: e["dim"] == d), 0)[f"r_{h}"]
        arr = F.when(text != "", F.split(text, ",")).otherwise(empty)
        if absent:
            arr = F.when(F.col(f"seen_{h}"), arr).otherwise(F.array(F.lit(ABSENT_MARKER)))
        cols.append(arr.alias(name(d)))
    return cols


def merged_days(days: Sequence[str], horizons: Sequence[tuple[str, int]] = HORIZONS) -> Column:
    """The first of the successive log days that the profiles of ``days`` all treat like ``dt``.

    Such days lie in the same horizons of every profile, so their sums can be
    kept as one: a week of profiles needs some thirty of them instead of 372.
    ``dt`` must lie in the longest horizon of one of ``days``.
    """
    starts = {shift_day(d, -n) for d in days for _, n in horizons} | {shift_day(d, 1) for d in days}
    return F.array_max(F.filter(F.array(*[F.lit(s) for s in sorted(starts)]), lambda s: s <= F.col("dt")))


def profiles_from_daily_state(
    daily_sums: DataFrame,
    presence: DataFrame,
    days: Sequence[str],
    horizons: Sequence[tuple[str, int]] = HORIZONS,
) -> DataFrame:
    """Interest profiles of several processing days at once, from stored per-day state.

    ``daily_sums`` holds ``dt, user_pin, dim, tag, weight`` (valid tokens summed
    per day) and ``presence`` holds ``dt, user_pin`` for every user with a kept
    line that day. The horizons of all days are summed side by side, so a state
    row moves once however many profiles it counts in, and not at all when the
    rows of a user and dimension already share a partition. Returns ``as_of``
    followed by the profile columns, with the rows of a user in one partition.
    """
    longest = max(n for _, n in horizons)
    inside = {
        f"{h}_{i}": F.col("dt").between(shift_day(d, -n), d) for i, d in enumerate(days) for h, n in horizons
    }
    in_reach = F.col("dt").between(shift_day(min(days), -longest), max(days))
    unknown = F.lit(None).cast("boolean")
    sums = daily_sums.where(in_reach).groupBy("user_pin", "dim", "tag").agg(
        *[F.sum(F.when(p, F.col("weight"))).alias(f"w_{w}") for w, p in inside.items()]
    )
    ranked = rank_windows(sums.withColumns({f"seen_{w}": unknown for w in inside}), ["user_pin"], list(inside))
    seen = presence.where(in_reach).groupBy("user_pin").agg(*[F.max(p).alias(f"seen_{w}") for w, p in inside.items()])
    gathered = _by_key(ranked.unionByName(seen, allowMissingColumns=True), ["user_pin"], list(inside))
    whole = next(h for h, n in horizons if n == longest)
    profiles = [
        F.struct(
            F.lit(d).alias("as_of"),
            F.col(f"seen_{whole}_{i}").alias("_seen"),
            *[c for h, _ in horizons for c in _lists(f"{h}_{i}", PROFILE_DIMENSIONS, lambda dim: profile_column(h, dim), True)],
        )
        for i, d in enumerate(days)
    ]
    columns = [profile_column(h, d) for h, _ in horizons for d in PROFILE_DIMENSIONS]
    return gathered.select("user_pin", F.inline(F.array(*profiles))).where("_seen").select("as_of", "user_pin", *columns)


def profile_from_daily_state(
    daily_sums: DataFrame, presence: DataFrame, as_of: str, horizons: Sequence[tuple[str, int]] = HORIZONS
) -> DataFrame:
    """The daily interest profile of ``as_of`` rebuilt from stored per-day state."""
    return profiles_from_daily_state(daily_sums, presence, [as_of], horizons).drop("as_of")


def daily_interest_profile(lines: DataFrame, as_of: str, keys: Sequence[str] = ("user_pin",)) -> DataFrame:
    """The published interest profile of ``as_of`` from raw log rows.

    Reads the 366 days ``as_of - 365 .. as_of`` once and derives the 91- and
    31-day horizons from the same rows.
    """
    longest = max(n for _, n in HORIZONS)
    return interest_profile(window_lines(lines, as_of, longest), as_of, keys=keys)


def single_horizon_profile(lines: DataFrame, as_of: str, lookback: int) -> DataFrame:
    """Ranked tags per user for one horizon of ``lookback + 1`` days; ``[]`` without valid tokens."""
    kept = window_lines(lines, as_of, lookback)
    return interest_profile(
        kept,
        as_of,
        horizons=[("h", lookback)],
        name=lambda h, d: d,
        absent=False,
    )


def user_tag_weights(lines: DataFrame, as_of: str) -> DataFrame:
    """Typed per (user, dim, tag) sums in the long, mid and short horizons.

    A horizon's weight is NULL when the tag has no valid token in it.
    """
    longest = max(n for _, n in HORIZONS)
    kept = window_lines(lines, as_of, longest)
    sums = windowed_tag_sums(kept, ["user_pin"], horizon_predicates(as_of), markers=False)
    return sums.select(
        "user_pin", "dim", "tag", *[F.col(f"w_{h}").alias(f"{h}_weight") for h, _ in HORIZONS]
    )


def raw_history(lines: DataFrame, as_of: str, lookback: int, parts: int = 64) -> DataFrame:
    """Every raw field value of each user's kept lines in the window, sorted, repeats kept.

    A user's lines are sorted in up to ``parts`` tasks. The lists that make up the
    user's row are then only merged: sorting an array of sorted runs takes one
    pass over it for each doubling of the runs.
    """
    dims = ("brand_id", "cid1", "cid2", "cid3", "blc", "product", "search_word")
    kept = window_lines(lines, as_of, lookback).withColumn("_part", F.pmod(F.xxhash64("device_id", *dims), F.lit(parts)))
    runs = kept.groupBy("user_pin", "_part").agg(
        F.count("*").alias("lines"), *[F.sort_array(F.collect_list(d)).alias(d) for d in dims]
    )
    return runs.groupBy("user_pin").agg(
        F.sum("lines").alias("lines"), *[F.sort_array(F.flatten(F.collect_list(d))).alias(d) for d in dims]
    )
