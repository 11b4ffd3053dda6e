"""Audience profiles: entities linked to users through devices on one day.

Join paths run entity -> device -> user account -> profile snapshot, all on
day D. Each path takes the first value of each of the 16 attributes. The
histograms are computed from a single unpivot of the paths instead of one
aggregation and one join per attribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilesmith.config import ATTRIBUTES, HISTOGRAM_COLUMNS
from profilesmith.functions.attributes import first_value, render_histogram
from profilesmith.sources.tables import snapshot


def first_values(user_profile: DataFrame, attrs: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """``user_pin`` and the first value of each attribute; reads only the nested ``value`` arrays."""
    return user_profile.select("user_pin", *[first_value(a).alias(a) for a in attrs])


def join_paths(
    entity_device: DataFrame,
    device_user: DataFrame,
    user_profile: DataFrame,
    as_of: str,
    attrs: Sequence[str] = ATTRIBUTES,
    keep_ids: bool = False,
) -> DataFrame:
    """One row per join path on day ``as_of``: ``bpin`` and each attribute's first value.

    Inner equi-joins on exact strings, so NULL keys never match and repeated
    rows or shared devices multiply paths. ``keep_ids`` also returns
    ``device_id`` and ``user_pin``.
    """
    links = snapshot(entity_device, as_of).select("bpin", "device_id")
    owners = snapshot(device_user, as_of).select("device_id", F.col("pin").alias("user_pin"))
    profiles = first_values(snapshot(user_profile, as_of), attrs)
    paths = links.join(owners, "device_id").join(profiles, "user_pin")
    ids = ["device_id", "user_pin"] if keep_ids else []
    return paths.select("bpin", *ids, *attrs)


def join_paths_days(
    entity_device: DataFrame,
    device_user: DataFrame,
    user_profile: DataFrame,
    days: Sequence[str],
    attrs: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Join paths of several days at once: ``dt, bpin`` and first values.

    Each input is scanned once for all ``days`` and the day is part of both
    join keys, so paths never cross days.
    """
    wanted = F.col("dt").isin(list(days))
    links = entity_device.where(wanted).select("dt", "bpin", "device_id")
    owners = device_user.where(wanted).select("dt", "device_id", F.col("pin").alias("user_pin"))
    profiles = user_profile.where(wanted).select(
        "dt", "user_pin", *[first_value(a).alias(a) for a in attrs]
    )
    paths = links.join(owners, ["dt", "device_id"]).join(profiles, ["dt", "user_pin"])
    return paths.select("dt", "bpin", *attrs)


def attribute_values(
    paths: DataFrame, attrs: Sequence[str] = ATTRIBUTES, keys: Sequence[str] = ("bpin",)
) -> DataFrame:
    """Unpivot paths of non-NULL entities to ``keys, attribute, value`` (NULL values kept)."""
    return (
        paths.where(F.col("bpin").isNotNull())
        .select(*keys, *attrs)
        .unpivot(list(keys), list(attrs), "attribute", "value")
    )


def value_counts(
    paths: DataFrame, attrs: Sequence[str] = ATTRIBUTES, keys: Sequence[str] = ("bpin",)
) -> DataFrame:
    """Paths per ``keys, attribute, value``; NULL is its own value."""
    return attribute_values(paths, attrs, keys).groupBy(*keys, "attribute", "value").count()


def attribute_histograms(counts: DataFrame, keys: Sequence[str] = ("bpin",)) -> DataFrame:
    """Per ``keys, attribute``: entries sorted by value in code-point order, NULL first.

    Returns both the typed entries and the rendered ``value:count`` string.
    Grouping by attribute as well as entity spreads a large entity over 16
    tasks.
    """
    entries = F.sort_array(F.collect_list(F.struct("value", "count")))
    return (
        counts.groupBy(*keys, "attribute")
        .agg(entries.alias("entries"))
        .withColumn("histogram", render_histogram("entries"))
    )


def audience_profile(
    paths: DataFrame,
    columns: Sequence[tuple[str, str]] = HISTOGRAM_COLUMNS,
    keys: Sequence[str] = ("bpin",),
) -> DataFrame:
    """One row per non-NULL entity (per ``keys``) with a ``value:count`` string per attribute."""
    attrs = [a for _, a in columns]
    hist = attribute_histograms(value_counts(paths, attrs, keys), keys)
    # One entry per attribute and entity; collect_list keeps this a hash aggregation.
    gathered = hist.groupBy(*keys).agg(F.collect_list(F.struct("attribute", "histogram")).alias("_h"))

    def pick(attr: str):
        return F.get(F.filter("_h", lambda e: e["attribute"] == attr), 0)["histogram"]

    return gathered.select(*keys, *[pick(a).alias(c) for c, a in columns])


def daily_audience_profile(
    entity_device: DataFrame, device_user: DataFrame, user_profile: DataFrame, as_of: str
) -> DataFrame:
    """The published audience profile of day ``as_of``."""
    return audience_profile(join_paths(entity_device, device_user, user_profile, as_of))


def with_shares(counts: DataFrame, count: str = "count", share: str = "share") -> DataFrame:
    """Add each value's share of its ``(bpin, attribute)`` total.

    The totals are a partially aggregated sum joined back on its keys, so a
    large entity's values are never gathered into one task.
    """
    totals = counts.groupBy("bpin", "attribute").agg(F.sum(count).alias("_total"))
    return counts.join(totals, ["bpin", "attribute"]).withColumn(
        share, F.col(count) / F.col("_total")
    ).drop("_total")


def histogram_long(paths: DataFrame) -> DataFrame:
    """Typed profile: per entity, attribute and value, the path count and its share.

    Counts of one attribute add up to the entity's paths, so the share needs
    no second pass over the paths.
    """
    return with_shares(value_counts(paths)).select("bpin", "attribute", "value", "count", "share")


def entities(paths: DataFrame) -> DataFrame:
    """Distinct ``bpin`` values among paths, NULL and ``''`` included."""
    return paths.select("bpin").distinct()
