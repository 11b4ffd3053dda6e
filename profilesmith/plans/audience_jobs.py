"""Audience jobs over the identity snapshot tables below a root folder.

Every job takes ``(spark, root)`` plus optional parameters and returns a
DataFrame. The processing day defaults to :func:`resolve_as_of`. Jobs that
publish write below the session's shared folder and return what they wrote,
read back through the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesmith.config import ATTRIBUTES, HISTOGRAM_COLUMNS, SPEND_ATTRIBUTE
from profilesmith.functions.attributes import first_value
from profilesmith.functions.dates import day_range, shift_day
from profilesmith.operators import audience as aud
from profilesmith.operators import identity as ident
from profilesmith.operators import sketches as sk
from profilesmith.operators import snapshots as snap
from profilesmith.operators.overlap import top_partners
from profilesmith.plans.context import audience_inputs, input_marks, require_day, resolve_as_of, table_location
from profilesmith.sources.tables import earliest_common_day
from profilesmith.plans.sql import paths_sql
from profilesmith.session import shared_dir, workspace_path
from profilesmith.sinks.tables import (
    built_days,
    forget_built,
    publish_partition,
    record_built,
    registered_days,
    replace_table,
)
from profilesmith.sinks.text import export_text

PATHS_SQL = paths_sql()


def _histogram_sql(attr: str, column: str, paths: str = "paths") -> str:
    return (
        f"SELECT bpin, string_agg(CASE WHEN v IS NULL THEN CAST(n AS VARCHAR) "
        f"ELSE v || ':' || CAST(n AS VARCHAR) END, ',' ORDER BY v NULLS FIRST) AS {column} "
        f"FROM (SELECT bpin, {attr} AS v, count(*) AS n FROM {paths} WHERE bpin IS NOT NULL "
        f"GROUP BY bpin, {attr}) GROUP BY bpin"
    )


def _profile_sql() -> str:
    ctes = ",\n".join(f"h_{c} AS ({_histogram_sql(a, c)})" for c, a in HISTOGRAM_COLUMNS)
    first = HISTOGRAM_COLUMNS[0][0]
    joins = "\n".join(f"JOIN h_{c} USING (bpin)" for c, _ in HISTOGRAM_COLUMNS[1:])
    cols = ", ".join(c for c, _ in HISTOGRAM_COLUMNS)
    return f"WITH paths AS ({PATHS_SQL}),\n{ctes}\nSELECT bpin, {cols} FROM h_{first}\n{joins}"


# Daily audience profile: one histogram per attribute, computed attribute by attribute and joined.
AUDIENCE_PROFILE_SQL = _profile_sql()

# Profile rows as tab-joined text lines, a NULL field written empty.
TEXT_EXPORT_SQL = (
    "SELECT concat_ws(chr(9), coalesce(bpin, ''), "
    + ", ".join(f"coalesce({c}, '')" for c, _ in HISTOGRAM_COLUMNS)
    + f") AS line FROM ({AUDIENCE_PROFILE_SQL})"
)

# Age histogram per entity.
AGE_MIX_SQL = f"WITH paths AS ({PATHS_SQL})\n{_histogram_sql('age', 'age_count_map')}"

# Distinct entities among the day's join paths, NULL and '' included.
AUDIENCE_ENTITIES_SQL = f"SELECT DISTINCT bpin FROM ({PATHS_SQL})"

# Staging rows: one per join path.
AUDIENCE_STAGE_SQL = f"SELECT bpin, {', '.join(ATTRIBUTES)} FROM ({PATHS_SQL})"

# First n profile rows by entity.
AUDIENCE_PREVIEW_SQL = f"SELECT * FROM ({AUDIENCE_PROFILE_SQL}) ORDER BY bpin LIMIT $n"

# Up to ten entities whose age histogram has two or more entries.
MULTI_BUCKET_SQL = (
    f"SELECT bpin, age_count_map FROM ({AGE_MIX_SQL}) "
    "WHERE contains(age_count_map, ',') ORDER BY bpin LIMIT 10"
)

# Typed long histogram with shares.
HISTOGRAM_LONG_SQL = (
    f"WITH paths AS ({PATHS_SQL}),\n"
    "tot AS (SELECT bpin, count(*) AS paths FROM paths WHERE bpin IS NOT NULL GROUP BY bpin),\n"
    "vals AS ("
    + " UNION ALL ".join(
        f"SELECT bpin, '{a}' AS attribute, {a} AS value FROM paths WHERE bpin IS NOT NULL"
        for a in ATTRIBUTES
    )
    + ")\n"
    "SELECT v.bpin, v.attribute, v.value, count(*) AS count, count(*) / any_value(t.paths) AS share "
    "FROM vals v JOIN tot t USING (bpin) GROUP BY v.bpin, v.attribute, v.value"
)

# Paths, distinct devices and distinct users per entity.
ENTITY_AUDIENCE_SIZE_SQL = (
    f"SELECT bpin, count(*) AS paths, count(DISTINCT device_id) AS devices, "
    f"count(DISTINCT user_pin) AS users FROM ({PATHS_SQL}) WHERE bpin IS NOT NULL GROUP BY bpin"
)

# Links whose device equals a user account id, per entity and whole age list.
DIRECT_DEVICE_AGE_SQL = (
    "SELECT e.bpin, p.age['value'] AS age_values, count(*) AS rows "
    "FROM entity_device e JOIN user_profile p ON e.device_id = p.user_pin "
    "GROUP BY e.bpin, p.age['value']"
)

# Entity links of day D whose device has no user mapping that day.
UNMATCHED_LINKS_SQL = (
    "SELECT bpin, device_id, count(*) AS links FROM entity_device e "
    "WHERE dt = '$as_of' AND NOT EXISTS (SELECT 1 FROM device_user d "
    "WHERE d.dt = '$as_of' AND d.device_id = e.device_id) GROUP BY bpin, device_id"
)

# Devices with two or more accounts on day D.
SHARED_DEVICE_SQL = (
    "SELECT device_id, count(DISTINCT pin) AS users, list_sort(list(DISTINCT pin)) AS pins "
    "FROM device_user WHERE dt = '$as_of' AND pin IS NOT NULL "
    "GROUP BY device_id HAVING count(DISTINCT pin) >= 2"
)


def _profile_for(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    ed, du, up = audience_inputs(spark, root)
    return aud.daily_audience_profile(ed, du, up, as_of)


def _paths(spark: SparkSession, root: str, as_of: str, **kw) -> DataFrame:
    ed, du, up = audience_inputs(spark, root)
    return aud.join_paths(ed, du, up, as_of, **kw)


def audience_profile_daily(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    table: str = "audience_profile",
    location: str | None = None,
) -> DataFrame:
    """Publish the day's audience profile as partition ``dt = D`` and return it.

    Fails before writing when an input has no rows for D. The table is created
    if absent; only partition D is replaced, so reruns leave one copy.
    """
    day = resolve_as_of(spark, root, as_of)
    ed, du, up = audience_inputs(spark, root)
    require_day({"entity_device": ed, "device_user": du, "user_profile": up}, day)
    profile = aud.daily_audience_profile(ed, du, up, day)
    return publish_partition(profile, table, day, location or table_location(spark, table))


def audience_stage_refresh(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    table: str = "audience_stage",
    location: str | None = None,
) -> DataFrame:
    """Replace the staging table with one row per join path of day D and return it."""
    day = resolve_as_of(spark, root, as_of)
    stage = _paths(spark, root, day)
    return replace_table(stage, table, location or table_location(spark, table))


def audience_entities(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Distinct entities with at least one join path on day D."""
    day = resolve_as_of(spark, root, as_of)
    return aud.entities(_paths(spark, root, day, attrs=()))


def age_mix_per_entity(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The age histogram of each entity's day-D audience."""
    day = resolve_as_of(spark, root, as_of)
    paths = _paths(spark, root, day, attrs=("age",))
    return aud.audience_profile(paths, columns=(("age_count_map", "age"),))


def audience_preview(spark: SparkSession, root: str, as_of: str | None = None, n: int = 20) -> DataFrame:
    """The first ``n`` profile rows in entity order.

    The ``n`` smallest entities with an audience are found first, and only
    their links are profiled.
    """
    day = resolve_as_of(spark, root, as_of)
    ed, du, up = audience_inputs(spark, root)
    entities = aud.entities(aud.join_paths(ed, du, up, day, attrs=())).where(F.col("bpin").isNotNull())
    links = ed.join(entities.orderBy("bpin").limit(n), "bpin", "left_semi")
    return aud.daily_audience_profile(links, du, up, day).orderBy("bpin")


def multi_bucket_entities(spark: SparkSession, root: str, as_of: str | None = None, n: int = 10) -> DataFrame:
    """Up to ``n`` entities, smallest first, whose age histogram has several entries."""
    return (
        age_mix_per_entity(spark, root, as_of)
        .where(F.col("age_count_map").contains(","))
        .orderBy("bpin")
        .limit(n)
    )


def direct_device_age_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entity links whose device id is itself a user account id, per entity and age list.

    No bridge table and no day filter: every day of both tables takes part.
    """
    ed, _, up = audience_inputs(spark, root)
    profiles = up.select("user_pin", F.col("age").getField("value").alias("age_values"))
    matches = ed.select("bpin", "device_id").join(
        profiles, F.col("device_id") == F.col("user_pin")
    )
    return matches.groupBy("bpin", "age_values").agg(F.count("*").alias("rows"))


def audience_text_export(
    spark: SparkSession, root: str, as_of: str | None = None, path: str | None = None
) -> DataFrame:
    """Write the day's profile as tab-separated text lines to a folder for D; return the lines."""
    day = resolve_as_of(spark, root, as_of)
    target = path or workspace_path(spark, "exports", "audience_profile", f"dt={day}")
    return export_text(_profile_for(spark, root, day), target)


def audience_histogram_long(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per entity, attribute and first value: path count and share of the entity's paths."""
    day = resolve_as_of(spark, root, as_of)
    return aud.histogram_long(_paths(spark, root, day))


def entity_audience_size(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per entity: join paths, distinct devices and distinct users on day D."""
    day = resolve_as_of(spark, root, as_of)
    paths = _paths(spark, root, day, attrs=(), keep_ids=True).where(F.col("bpin").isNotNull())
    return paths.groupBy("bpin").agg(
        F.count("*").alias("paths"),
        F.countDistinct("device_id").alias("devices"),
        F.countDistinct("user_pin").alias("users"),
    )


def unmatched_entity_devices(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Day-D entity links whose exact device id has no user mapping that day."""
    day = resolve_as_of(spark, root, as_of)
    ed, du, _ = audience_inputs(spark, root)
    links = ed.where(F.col("dt") == day).select("bpin", "device_id")
    mapped = du.where(F.col("dt") == day).select("device_id")
    # A NULL device never finds a partner in an anti join, so it stays unmatched.
    return (
        links.join(mapped, links["device_id"] == mapped["device_id"], "left_anti")
        .groupBy("bpin", "device_id")
        .agg(F.count("*").alias("links"))
    )


def shared_device_report(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Devices mapped to two or more accounts on day D, with the sorted accounts."""
    day = resolve_as_of(spark, root, as_of)
    _, du, _ = audience_inputs(spark, root)
    pairs = du.where((F.col("dt") == day) & F.col("pin").isNotNull()).select("device_id", "pin").distinct()
    return (
        pairs.groupBy("device_id")
        .agg(F.count("*").alias("users"), F.sort_array(F.collect_list("pin")).alias("pins"))
        .where(F.col("users") >= 2)
    )


def audience_profile_backfill(
    spark: SparkSession,
    root: str,
    first: str | None = None,
    last: str | None = None,
    table: str = "audience_profile_backfill",
    location: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Rebuild the audience partitions of ``first .. last``; return their rows with ``dt``.

    ``last`` defaults to D and ``first`` to the oldest day all three inputs
    hold. One day after the other is joined, counted and published, so a
    stopped run leaves its finished days in place; a day reads its own
    snapshots only. A restart skips days already built from the same input,
    unless ``resume`` is off. A day without join paths ends up with no rows.
    """
    end = resolve_as_of(spark, root, last)
    ed, du, up = audience_inputs(spark, root)
    if first is None:
        first = earliest_common_day(ed, du, up) or end
    days = day_range(first, end)
    target = location or table_location(spark, table)
    marks = input_marks([ed, du, up], root, days)
    done = built_days(spark, table, marks) if resume else set()
    if done:
        done &= set(registered_days(spark, table))
    todo = [d for d in days if d not in done]
    forget_built(spark, table, todo)
    for day in todo:
        publish_partition(aud.audience_profile(aud.join_paths(ed, du, up, day)), table, day, target)
        if day in marks:
            record_built(spark, table, day, marks[day])
    out = spark.table(table).where(F.col("dt").isin(days))
    return out.select("dt", *[c for c in out.columns if c != "dt"])


def audience_profile_day_change(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per entity, attribute and value: path counts on D and D - 1 and their difference.

    Both days are joined in one pass with the day in the join keys.
    """
    day = resolve_as_of(spark, root, as_of)
    prev = shift_day(day, -1)
    ed, du, up = audience_inputs(spark, root)
    counts = aud.value_counts(aud.join_paths_days(ed, du, up, [prev, day]), keys=("dt", "bpin"))
    both = counts.groupBy("bpin", "attribute", "value").agg(
        F.sum(F.when(F.col("dt") == day, F.col("count")).otherwise(0)).alias("count_d"),
        F.sum(F.when(F.col("dt") == prev, F.col("count")).otherwise(0)).alias("count_prev"),
    )
    return both.withColumn("delta", F.col("count_d") - F.col("count_prev"))


def entity_link_churn(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per entity: distinct device links on D and D - 1, gained and lost."""
    day = resolve_as_of(spark, root, as_of)
    prev = shift_day(day, -1)
    ed, _, _ = audience_inputs(spark, root)
    links = (
        ed.where(F.col("dt").isin(day, prev) & F.col("bpin").isNotNull() & F.col("device_id").isNotNull())
        .groupBy("bpin", "device_id")
        .agg(
            F.max(F.col("dt") == day).alias("now"),
            F.max(F.col("dt") == prev).alias("before"),
        )
    )
    return links.groupBy("bpin").agg(
        F.count_if("now").alias("devices_d"),
        F.count_if("before").alias("devices_prev"),
        F.count_if(F.col("now") & ~F.col("before")).alias("gained"),
        F.count_if(~F.col("now") & F.col("before")).alias("lost"),
    )


# Rows, distinct rows and NULL-key rows per input and day.
INPUT_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS input, dt, count(*) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name} x WHERE x.dt = t.dt)) AS distinct_rows, "
    f"count(*) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in keys)}) AS null_key_rows "
    f"FROM {name} t GROUP BY dt"
    for name, keys in (
        ("entity_device", ("bpin", "device_id")),
        ("device_user", ("device_id", "pin")),
        ("user_profile", ("user_pin",)),
    )
)

# Completeness of each attribute per snapshot day.
ATTRIBUTE_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT dt, '{a}' AS attribute, count(*) AS rows, "
    f"count(*) FILTER (WHERE {a} IS NULL) AS null_struct, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND ({a}['value'] IS NULL OR len({a}['value']) = 0)) AS empty_array, "
    f"count(*) FILTER (WHERE len({a}['value']) >= 2) AS multi_value, "
    f"count(*) FILTER (WHERE len({a}['value']) >= 1 AND {a}['value'][1] IS NULL) AS null_first, "
    f"count(DISTINCT {a}['value'][1]) AS distinct_first FROM user_profile GROUP BY dt"
    for a in ATTRIBUTES
)

# Latest snapshot rows per user on or before D.
PROFILE_LATEST_SQL = (
    "SELECT DISTINCT p.* FROM user_profile p JOIN (SELECT user_pin, max(dt) AS dt FROM user_profile "
    "WHERE user_pin IS NOT NULL AND dt <= '$as_of' GROUP BY user_pin) l USING (user_pin, dt)"
)

# Day-over-day change of value counts per entity, attribute and value.
DAY_CHANGE_SQL = (
    f"WITH paths AS ({paths_sql(days=chr(39) + '$as_of' + chr(39) + ', CAST(DATE ' + chr(39) + '$as_of' + chr(39) + ' - 1 AS VARCHAR)')}),\n"
    "vals AS ("
    + " UNION ALL ".join(
        f"SELECT dt, bpin, '{a}' AS attribute, {a} AS value FROM paths WHERE bpin IS NOT NULL"
        for a in ATTRIBUTES
    )
    + ")\n"
    "SELECT bpin, attribute, value, count(*) FILTER (WHERE dt = '$as_of') AS count_d, "
    "count(*) FILTER (WHERE dt <> '$as_of') AS count_prev, "
    "count(*) FILTER (WHERE dt = '$as_of') - count(*) FILTER (WHERE dt <> '$as_of') AS delta "
    "FROM vals GROUP BY bpin, attribute, value"
)

# Device links gained and lost per entity.
LINK_CHURN_SQL = (
    "WITH l AS (SELECT DISTINCT bpin, device_id, dt FROM entity_device WHERE bpin IS NOT NULL "
    "AND device_id IS NOT NULL AND dt IN ('$as_of', CAST(DATE '$as_of' - 1 AS VARCHAR))),\n"
    "p AS (SELECT bpin, device_id, bool_or(dt = '$as_of') AS now, bool_or(dt <> '$as_of') AS before "
    "FROM l GROUP BY bpin, device_id)\n"
    "SELECT bpin, count(*) FILTER (WHERE now) AS devices_d, count(*) FILTER (WHERE before) AS devices_prev, "
    "count(*) FILTER (WHERE now AND NOT before) AS gained, count(*) FILTER (WHERE before AND NOT now) AS lost "
    "FROM p GROUP BY bpin"
)

# Attribute value sets that changed between D-1 and D.
CHANGE_LOG_SQL = "\nUNION ALL\n".join(
    f"SELECT user_pin, '{a}' AS attribute, "
    f"list_sort(list(DISTINCT v) FILTER (WHERE dt <> '$as_of'), 'ASC', 'NULLS FIRST') AS prev_values, "
    f"list_sort(list(DISTINCT v) FILTER (WHERE dt = '$as_of'), 'ASC', 'NULLS FIRST') AS new_values "
    f"FROM (SELECT user_pin, dt, {a}['value'][1] AS v FROM user_profile "
    f"WHERE dt IN ('$as_of', CAST(DATE '$as_of' - 1 AS VARCHAR))) "
    f"GROUP BY user_pin HAVING count(*) FILTER (WHERE dt = '$as_of') > 0 "
    f"AND count(*) FILTER (WHERE dt <> '$as_of') > 0 AND prev_values IS DISTINCT FROM new_values"
    for a in ATTRIBUTES
)

# Top partners by shared audience.
ENTITY_OVERLAP_SQL = (
    f"WITH m AS (SELECT DISTINCT bpin, user_pin FROM ({PATHS_SQL}) WHERE bpin IS NOT NULL),\n"
    "s AS (SELECT bpin, count(*) AS n FROM m GROUP BY bpin),\n"
    "p AS (SELECT a.bpin, b.bpin AS partner, count(*) AS shared FROM m a JOIN m b "
    "ON a.user_pin = b.user_pin AND a.bpin <> b.bpin GROUP BY a.bpin, b.bpin),\n"
    "r AS (SELECT p.*, p.shared / (sa.n + sb.n - p.shared) AS jaccard, row_number() OVER "
    "(PARTITION BY p.bpin ORDER BY p.shared DESC, p.partner) AS rank FROM p "
    "JOIN s sa ON sa.bpin = p.bpin JOIN s sb ON sb.bpin = p.partner)\n"
    "SELECT bpin, CAST(rank AS INTEGER) AS rank, partner, shared, jaccard FROM r WHERE rank <= $k"
)


def audience_input_check(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Rows, distinct rows and NULL-key rows per input and day.

    Raises when any input has no rows for D, which stops the audience run
    before anything is published.
    """
    day = resolve_as_of(spark, root, as_of)
    ed, du, up = audience_inputs(spark, root)
    stats = (
        snap.input_stats(ed, "entity_device", ("bpin", "device_id"))
        .unionByName(snap.input_stats(du, "device_user", ("device_id", "pin")))
        .unionByName(snap.input_stats(up, "user_profile", ("user_pin",)))
    ).checkpoint()
    present = {r["input"] for r in stats.where(F.col("dt") == day).select("input").collect()}
    missing = sorted({"entity_device", "device_user", "user_profile"} - present)
    if missing:
        raise ValueError(f"inputs without rows for {day}: {', '.join(missing)}")
    return stats


def profile_attribute_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot day and attribute: NULL structs, empty arrays, multi-values and distinct first values."""
    _, _, up = audience_inputs(spark, root)
    return snap.attribute_coverage(up)


def user_profile_latest(
    spark: SparkSession, root: str, as_of: str | None = None, table: str = "user_profile_current"
) -> DataFrame:
    """Replace the current-snapshot table with each user's latest rows on or before D."""
    day = resolve_as_of(spark, root, as_of)
    _, _, up = audience_inputs(spark, root)
    latest = snap.latest_snapshot(up, day)
    return replace_table(latest, table, table_location(spark, table))


def profile_change_log(
    spark: SparkSession, root: str, as_of: str | None = None, table: str = "profile_change_log"
) -> DataFrame:
    """Attributes whose first-value set changed between D - 1 and D, appended under ``dt = D``."""
    day = resolve_as_of(spark, root, as_of)
    _, _, up = audience_inputs(spark, root)
    changes = snap.changed_values(up, day, shift_day(day, -1))
    return publish_partition(changes, table, day, table_location(spark, table))


def identity_components(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Connected components of devices and accounts linked on day D."""
    day = resolve_as_of(spark, root, as_of)
    _, du, _ = audience_inputs(spark, root)
    edges = du.where(
        (F.col("dt") == day) & F.col("device_id").isNotNull() & F.col("pin").isNotNull() & (F.col("pin") != "")
    ).select("device_id", "pin")
    return ident.component_nodes(edges)


def entity_audience_overlap(
    spark: SparkSession, root: str, as_of: str | None = None, k: int = 10, heavy_threshold: int = 1000
) -> DataFrame:
    """Per entity, the ``k`` entities sharing most of its distinct users, with Jaccard similarity.

    Exact. Users linked to more than ``heavy_threshold`` entities never enter
    the pair-forming self-join; their contribution is added from per-entity
    signatures (see :mod:`profilesmith.operators.overlap`).
    """
    day = resolve_as_of(spark, root, as_of)
    shared_dir(spark)
    members = (
        _paths(spark, root, day, attrs=(), keep_ids=True)
        .where(F.col("bpin").isNotNull())
        .select("bpin", "user_pin")
        .distinct()
    )
    return top_partners(members, "bpin", "user_pin", k, heavy_threshold)


def approx_distinct_users_per_entity(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """HyperLogLog estimate of distinct users per entity, with the exact path count."""
    day = resolve_as_of(spark, root, as_of)
    paths = _paths(spark, root, day, attrs=(), keep_ids=True).where(F.col("bpin").isNotNull())
    return paths.groupBy("bpin").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_pin", 14)).cast("double").alias("users_est"),
        F.count("*").alias("paths"),
    )


def approx_spend_quantiles_per_entity(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of the spend attribute over each entity's paths."""
    day = resolve_as_of(spark, root, as_of)
    paths = _paths(spark, root, day, attrs=(SPEND_ATTRIBUTE,)).where(F.col("bpin").isNotNull())
    spend = paths.select("bpin", sk.decimal_value(SPEND_ATTRIBUTE).alias("spend")).where(
        F.col("spend").isNotNull()
    )
    q = F.percentile_approx("spend", [0.5, 0.9], 10000)
    return spend.groupBy("bpin").agg(F.count("*").alias("spend_paths"), q.alias("_q")).select(
        "bpin", "spend_paths", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_entity_overlap(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    min_jaccard: float = 0.2,
    hashes: int = 256,
    rows_per_band: int = 2,
) -> DataFrame:
    """Entity pairs with strongly overlapping audiences, found by MinHash banding.

    Signatures are per-entity minima of seeded hashes (partially aggregated);
    pairs sharing a band bucket are candidates, and only candidates get an
    exact Jaccard check. Both orders of each pair are returned.
    """
    day = resolve_as_of(spark, root, as_of)
    members = (
        _paths(spark, root, day, attrs=(), keep_ids=True)
        .where(F.col("bpin").isNotNull())
        .select("bpin", "user_pin")
        .distinct()
    )
    sigs = sk.minhash_signatures(members, "bpin", "user_pin", hashes)
    cands = sk.lsh_candidates(sigs, "bpin", hashes // rows_per_band, rows_per_band)
    scored = sk.exact_overlap(cands, members, "bpin", "user_pin").where(F.col("jaccard") >= min_jaccard)
    one = scored.select(F.col("a").alias("bpin"), F.col("b").alias("partner"), F.col("jaccard").alias("jaccard_est"))
    other = scored.select(F.col("b").alias("bpin"), F.col("a").alias("partner"), F.col("jaccard").alias("jaccard_est"))
    return one.unionByName(other)


def sampled_audience_profile(
    spark: SparkSession, root: str, as_of: str | None = None, rate: float = 0.1, seed: int = 17
) -> DataFrame:
    """Attribute shares per entity estimated from a random sample of the day's paths.

    A hash of the path, its repeat number and the seed decides, so the same
    seed gives the same sample however the rows are partitioned.
    """
    day = resolve_as_of(spark, root, as_of)
    paths = _paths(spark, root, day).where(F.col("bpin").isNotNull())
    repeats = paths.groupBy(*paths.columns).agg(F.count("*").alias("_n"))
    numbered = repeats.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    draw = F.pmod(F.xxhash64(*paths.columns, "_i", F.lit(seed)), F.lit(1_000_000))
    sample = numbered.where(draw < round(rate * 1_000_000)).select(*paths.columns)
    counts = aud.value_counts(sample).withColumnRenamed("count", "sampled")
    return aud.with_shares(counts, count="sampled", share="share_est").select(
        "bpin", "attribute", "value", "sampled", "share_est"
    )


def household_attribute_propagation(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Day-D first attribute values with gaps filled from accounts sharing a device.

    One row per (user, attribute) of the day's profiled accounts; filled values
    carry the round in which they were found.
    """
    day = resolve_as_of(spark, root, as_of)
    _, du, up = audience_inputs(spark, root)
    edges = du.where(
        (F.col("dt") == day) & F.col("device_id").isNotNull() & F.col("pin").isNotNull() & (F.col("pin") != "")
    ).select("device_id", "pin")
    firsts = (
        up.where((F.col("dt") == day) & F.col("user_pin").isNotNull() & (F.col("user_pin") != ""))
        .select("user_pin", *[first_value(a).alias(a) for a in ATTRIBUTES])
        .unpivot(["user_pin"], list(ATTRIBUTES), "attribute", "value")
        .groupBy("user_pin", "attribute")
        .agg(F.min("value").alias("value"))
    )
    return ident.propagate_attributes(edges, firsts)
