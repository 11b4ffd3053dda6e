"""Interest jobs over the raw interest log below a root folder.

Every job takes ``(spark, root)`` plus optional parameters and returns a
DataFrame; the processing day defaults to :func:`resolve_as_of`. Day filters
are applied to the raw rows so they reach the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilesmith.config import (
    DIMENSIONS,
    HORIZONS,
    LATE_AFTER_HOURS,
    LINE_FIELDS,
    LONGEST_LOOKBACK,
    PROFILE_DIMENSIONS,
    RETENTION_DAYS,
)
from profilesmith.functions.dates import compact_day, day_range, in_window, shift_day, yesterday
from profilesmith.operators import interest as itr
from profilesmith.operators.ranking import top_k_per_group
from profilesmith.operators import sketches as sk
from profilesmith.operators import tags
from profilesmith.plans.context import input_marks, resolve_as_of, table_location
from profilesmith.session import shared_dir
from profilesmith.plans.sql import TOKEN_RE, kept_lines_sql, tokens_sql, valid_tokens_sql
from profilesmith.sinks.tables import (
    bucketed_table,
    built_days,
    ensure_partitioned_table,
    expire_partition,
    forget_built,
    overwrite_days,
    partition_row_counts,
    publish_partition,
    record_built,
    recover_partitions,
    registered_days,
    replace_table,
)
from profilesmith.functions.lines import line_fields
from profilesmith.functions.tokens import TOKEN_PATTERN
from profilesmith.sources.interest_log import kept_lines, parse_log_lines, read_log_lines, read_log_text

PROFILE_COLUMNS = [itr.profile_column(h, d) for h, _ in HORIZONS for d in PROFILE_DIMENSIONS]


# Daily users of each tag against its 28 days before, joined day by day.
TAG_SPIKES_SQL = (
    f"WITH kept AS ({kept_lines_sql()}),\n"
    f"d AS (SELECT dt::DATE AS d, dim, tag, count(DISTINCT user_pin) AS users FROM ({valid_tokens_sql('kept', 'dt, user_pin')})\n"
    "WHERE user_pin <> '' GROUP BY ALL)\n"
    "SELECT a.d::VARCHAR AS dt, a.dim, a.tag, a.users, coalesce(sum(b.users), 0) / 28 AS daily_average\n"
    "FROM d a LEFT JOIN d b ON a.dim = b.dim AND a.tag = b.tag AND b.d BETWEEN a.d - 28 AND a.d - 1\n"
    "WHERE a.users >= 5 AND a.d >= (SELECT min(dt)::DATE + 28 FROM interest_lines)\n"
    "GROUP BY ALL HAVING a.users * 28 > 3 * coalesce(sum(b.users), 0)"
)


def _window_sql(lookback: int) -> str:
    return f"dt BETWEEN CAST(DATE '$as_of' - {lookback} AS VARCHAR) AND '$as_of'"


def _profile_sql(horizons, keys: str = "user_pin", name=itr.profile_column, absent: bool = True) -> str:
    """Reference profile: per horizon, sums, ranked lists and presence, joined back per key."""
    longest = max(n for _, n in horizons)
    parts = [
        f"kept AS ({kept_lines_sql(_window_sql(longest))})",
        f"tok AS ({valid_tokens_sql('kept', 'dt, ' + keys)})",
        f"present AS (SELECT DISTINCT {keys} FROM kept)",
    ]
    select = [f"u.{k}" for k in keys.split(", ")]
    joins = []
    for h, n in horizons:
        lo = f"CAST(DATE '$as_of' - {n} AS VARCHAR)"
        on = " AND ".join(f"{h}_p.{k} = u.{k}" for k in keys.split(", "))
        onw = " AND ".join(f"{h}_w.{k} = u.{k}" for k in keys.split(", "))
        pivot = ", ".join(
            f"any_value(l) FILTER (WHERE dim = '{d}') AS {d}" for d in PROFILE_DIMENSIONS
        )
        parts += [
            f"{h}_s AS (SELECT {keys}, dim, tag, CAST(sum(weight) AS BIGINT) AS w FROM tok "
            f"WHERE dt >= {lo} GROUP BY {keys}, dim, tag)",
            f"{h}_l AS (SELECT {keys}, dim, list(tag || ';' || CAST(w AS VARCHAR) ORDER BY w DESC, tag) AS l "
            f"FROM {h}_s GROUP BY {keys}, dim)",
            f"{h}_w AS (SELECT {keys}, {pivot} FROM {h}_l GROUP BY {keys})",
            f"{h}_p AS (SELECT DISTINCT {keys} FROM kept WHERE dt >= {lo})",
        ]
        for d in PROFILE_DIMENSIONS:
            arr = f"coalesce({h}_w.{d}, CAST([] AS VARCHAR[]))"
            if absent:
                arr = f"CASE WHEN {h}_p.present IS NULL THEN ['-1'] ELSE {arr} END"
            select.append(f"{arr} AS {name(h, d)}")
        joins.append(
            f"LEFT JOIN (SELECT *, TRUE AS present FROM {h}_p) {h}_p ON {on}\nLEFT JOIN {h}_w ON {onw}"
        )
    return (
        "WITH " + ",\n".join(parts) + "\nSELECT " + ",\n  ".join(select) + "\nFROM present u\n" + "\n".join(joins)
    )


# Daily interest profile: each horizon summed, ranked and checked for presence on its own.
INTEREST_PROFILE_SQL = _profile_sql(HORIZONS)

# Per device and user pair instead of per user.
DEVICE_INTEREST_PROFILE_SQL = _profile_sql(HORIZONS, keys="device_id, user_pin")

# One horizon of n days before D; no absence marker.
HORIZON_PROFILE_SQL = _profile_sql((("h", 30),), name=lambda h, d: d, absent=False)

# Kept lines of all days.
_ALL_KEPT = f"kept AS ({kept_lines_sql()})"

# Daily sums per user, dimension and tag.
DAILY_TAG_SUMS_SQL = (
    f"WITH {_ALL_KEPT}, tok AS ({valid_tokens_sql('kept', 'dt, user_pin')})\n"
    "SELECT dt, user_pin, dim, tag, CAST(sum(weight) AS BIGINT) AS weight, count(*) AS tokens "
    "FROM tok GROUP BY dt, user_pin, dim, tag"
)

# Daily trend per dimension and tag.
TAG_TREND_SQL = (
    f"WITH {_ALL_KEPT}, tok AS ({valid_tokens_sql('kept', 'dt, user_pin')})\n"
    "SELECT dt, dim, tag, CAST(sum(weight) AS BIGINT) AS weight, count(DISTINCT user_pin) AS users "
    "FROM tok GROUP BY dt, dim, tag"
)

_LONG_KEPT = f"kept AS ({kept_lines_sql(_window_sql(LONGEST_LOOKBACK))})"

# Heaviest tags of each dimension over the long horizon.
TOP_TAGS_SQL = (
    f"WITH {_LONG_KEPT}, tok AS ({valid_tokens_sql('kept', 'dt, user_pin')}),\n"
    "s AS (SELECT dim, tag, CAST(sum(weight) AS BIGINT) AS weight, count(DISTINCT user_pin) AS users "
    "FROM tok GROUP BY dim, tag)\n"
    "SELECT dim, CAST(rn AS INTEGER) AS rank, tag, weight, users FROM ("
    "SELECT *, row_number() OVER (PARTITION BY dim ORDER BY weight DESC, tag) AS rn FROM s) "
    "WHERE rn <= $k"
)

# Users reached by each tag per horizon.
USER_REACH_SQL = (
    f"WITH {_LONG_KEPT}, tok AS ({valid_tokens_sql('kept', 'dt, user_pin')})\n"
    "SELECT dim, tag, count(DISTINCT user_pin) AS users_long, "
    "count(DISTINCT user_pin) FILTER (WHERE dt >= CAST(DATE '$as_of' - 90 AS VARCHAR)) AS users_mid, "
    "count(DISTINCT user_pin) FILTER (WHERE dt >= CAST(DATE '$as_of' - 30 AS VARCHAR)) AS users_short "
    "FROM tok GROUP BY dim, tag"
)

# Typed per-horizon sums.
USER_TAG_WEIGHTS_SQL = (
    f"WITH {_LONG_KEPT}, tok AS ({valid_tokens_sql('kept', 'dt, user_pin')})\n"
    "SELECT user_pin, dim, tag, CAST(sum(weight) AS BIGINT) AS long_weight, "
    "CAST(sum(weight) FILTER (WHERE dt >= CAST(DATE '$as_of' - 90 AS VARCHAR)) AS BIGINT) AS mid_weight, "
    "CAST(sum(weight) FILTER (WHERE dt >= CAST(DATE '$as_of' - 30 AS VARCHAR)) AS BIGINT) AS short_weight "
    "FROM tok GROUP BY user_pin, dim, tag"
)

# Short-to-long daily-average ratio per tag.
TAG_MOMENTUM_SQL = (
    f"WITH {_LONG_KEPT}, tok AS ({valid_tokens_sql('kept', 'dt, user_pin')}),\n"
    "s AS (SELECT dim, tag, CAST(coalesce(sum(weight) FILTER (WHERE dt >= CAST(DATE '$as_of' - 30 AS VARCHAR)), 0) AS BIGINT) AS short_weight, "
    "CAST(sum(weight) AS BIGINT) AS long_weight FROM tok GROUP BY dim, tag)\n"
    "SELECT dim, tag, short_weight, long_weight, "
    "CASE WHEN long_weight = 0 THEN NULL ELSE (short_weight / 31.0) / (long_weight / 366.0) END AS momentum FROM s"
)

# Activity per user over the horizons.
USER_ACTIVITY_SQL = (
    f"WITH {_LONG_KEPT}\n"
    "SELECT user_pin, CAST(count(DISTINCT dt) AS INTEGER) AS days_long, "
    "CAST(count(DISTINCT dt) FILTER (WHERE dt >= CAST(DATE '$as_of' - 90 AS VARCHAR)) AS INTEGER) AS days_mid, "
    "CAST(count(DISTINCT dt) FILTER (WHERE dt >= CAST(DATE '$as_of' - 30 AS VARCHAR)) AS INTEGER) AS days_short, "
    "count(*) AS lines_long, min(dt) AS first_dt, max(dt) AS last_dt FROM kept GROUP BY user_pin"
)

# Users of each month cohort who are active in the months after it.
USER_RETENTION_SQL = (
    f"WITH kept AS ({kept_lines_sql()}),\n"
    "active AS (SELECT DISTINCT user_pin, CAST(substr(dt, 1, 4) AS INTEGER) * 12 + CAST(substr(dt, 6, 2) AS INTEGER) AS m, "
    "substr(dt, 1, 7) AS month FROM kept WHERE user_pin <> ''),\n"
    "first AS (SELECT user_pin, min(m) AS m0, min(month) AS cohort_month FROM active GROUP BY user_pin),\n"
    "sizes AS (SELECT cohort_month, m0, count(*) AS cohort_users FROM first GROUP BY ALL),\n"
    "grid AS (SELECT *, unnest(range((SELECT max(m) FROM active) - m0 + 1)) AS months_since FROM sizes),\n"
    "seen AS (SELECT m0, m - m0 AS months_since, count(*) AS n FROM active JOIN first USING (user_pin) GROUP BY ALL)\n"
    "SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_users, coalesce(n, 0) AS active_users, "
    "coalesce(n, 0) / cohort_users AS retention FROM grid LEFT JOIN seen USING (m0, months_since)"
)

# The most active users of the long horizon.
TOP_ACTIVE_USERS_SQL = (
    f"WITH {_LONG_KEPT},\n"
    "s AS (SELECT user_pin, count(*) AS lines, count(DISTINCT dt) AS days, count(DISTINCT device_id) AS devices "
    "FROM kept GROUP BY user_pin)\n"
    "SELECT CAST(row_number() OVER (ORDER BY lines DESC, user_pin) AS INTEGER) AS rank, * FROM s "
    "ORDER BY lines DESC, user_pin LIMIT $k"
)

# Devices seen with several accounts.
DEVICE_USER_SWITCH_SQL = (
    f"WITH {_LONG_KEPT}\n"
    "SELECT device_id, count(DISTINCT user_pin) AS users, list_sort(list(DISTINCT user_pin)) AS pins, "
    "count(*) AS lines FROM kept WHERE user_pin <> '' GROUP BY device_id HAVING count(DISTINCT user_pin) >= 2"
)

# Files landing more than 48 hours after their day starts.
LATE_FILES_SQL = (
    "SELECT dt, file_name, max(landed_at) AS landed_at, "
    "CAST(floor((epoch(max(landed_at)) - epoch(CAST(dt AS DATE))) / 3600) AS BIGINT) AS delay_hours, "
    "count(*) AS lines FROM interest_lines GROUP BY dt, file_name "
    "HAVING epoch(max(landed_at)) - epoch(CAST(dt AS DATE)) > 48 * 3600"
)

# Lines, usable lines, files and late lines per calendar day of the window.
DAY_COVERAGE_SQL = (
    "WITH days AS (SELECT CAST(CAST(DATE '$as_of' - CAST(i AS INTEGER) AS DATE) AS VARCHAR) AS dt, CAST(i AS INTEGER) AS days_before "
    "FROM range(0, 366) t(i)),\n"
    "s AS (SELECT dt, count(*) AS lines, "
    "count(*) FILTER (WHERE len(string_split(regexp_replace(line, '\\t+\\z', ''), chr(9))) = 9) AS kept_lines, "
    "count(DISTINCT file_name) AS files, "
    "count(*) FILTER (WHERE epoch(landed_at) - epoch(CAST(dt AS DATE)) > 48 * 3600) AS late_lines "
    "FROM interest_lines GROUP BY dt)\n"
    "SELECT d.dt, d.days_before, coalesce(s.lines, 0) AS lines, coalesce(s.kept_lines, 0) AS kept_lines, "
    "coalesce(s.files, 0) AS files, coalesce(s.late_lines, 0) AS late_lines FROM days d LEFT JOIN s USING (dt)"
)

# Per-day line and token quality counts.
LINE_QUALITY_SQL = (
    f"WITH {_ALL_KEPT},\n"
    "lines AS (SELECT dt, count(*) AS lines, count(*) - count(DISTINCT (file_name, line)) AS repeated_lines "
    "FROM interest_lines GROUP BY dt),\n"
    "k AS (SELECT dt, count(*) AS kept_lines, count(*) FILTER (WHERE user_pin = '') AS empty_user_lines "
    "FROM kept GROUP BY dt),\n"
    "t AS (SELECT dt, count(*) FILTER (WHERE regexp_matches(token, '^([^:]*):([0-9]+):*\\z')) AS valid_tokens, "
    "count(*) FILTER (WHERE NOT regexp_matches(token, '^([^:]*):([0-9]+):*\\z')) AS invalid_tokens "
    "FROM (SELECT dt, unnest(string_split(brand_id, ',')) AS token FROM kept UNION ALL "
    "SELECT dt, unnest(string_split(cid1, ',')) FROM kept UNION ALL SELECT dt, unnest(string_split(cid2, ',')) FROM kept UNION ALL "
    "SELECT dt, unnest(string_split(cid3, ',')) FROM kept UNION ALL SELECT dt, unnest(string_split(blc, ',')) FROM kept UNION ALL "
    "SELECT dt, unnest(string_split(product, ',')) FROM kept UNION ALL SELECT dt, unnest(string_split(search_word, ',')) FROM kept) "
    "WHERE token <> '' GROUP BY dt)\n"
    "SELECT l.dt, l.lines, coalesce(k.kept_lines, 0) AS kept_lines, l.lines - coalesce(k.kept_lines, 0) AS bad_field_count, "
    "coalesce(k.empty_user_lines, 0) AS empty_user_lines, l.repeated_lines, coalesce(t.valid_tokens, 0) AS valid_tokens, "
    "coalesce(t.invalid_tokens, 0) AS invalid_tokens FROM lines l LEFT JOIN k USING (dt) LEFT JOIN t USING (dt)"
)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_log_lines(spark, root)


def _kept_long(spark: SparkSession, root: str, day: str, keep=("dt",)) -> DataFrame:
    return itr.window_lines(_lines(spark, root), day, LONGEST_LOOKBACK, keep=keep)


def interest_profile_daily(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    table: str = "interest_profile",
    location: str | None = None,
    retention_days: int = RETENTION_DAYS,
    fmt: str = "parquet",
    files: int | None = None,
) -> DataFrame:
    """Publish the day's interest profile as partition ``dt = D``, then expire ``D - 7``.

    The 366-day window is read once. Retention runs only after the new
    partition is written, so a failed run never loses the previous profile.
    ``fmt`` is the format of a new table, ``files`` the number of files to write.
    """
    day = resolve_as_of(spark, root, as_of)
    profile = itr.daily_interest_profile(_lines(spark, root), day)
    out = publish_partition(profile, table, day, location or table_location(spark, table), fmt, files, rebalance=False)
    expire_partition(spark, table, day, retention_days)
    return out


def interest_profile_from_text_days(
    spark: SparkSession,
    log_root: str,
    as_of: str | None = None,
    files: int = 1000,
    missing: str = "error",
    table: str = "interest_profile_orc",
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Publish the interest profile of D, by default yesterday, from text files as an ORC partition.

    ``log_root`` holds one ``yyyy-MM-dd`` folder of raw lines per day. An absent
    day stops the run before anything is written unless ``missing`` is
    ``"skip"``. Partition ``D - 7`` goes once the new one is written.
    """
    day = as_of or yesterday()
    lines = read_log_text(spark, log_root, shift_day(day, -LONGEST_LOOKBACK), day, missing)
    profile = itr.daily_interest_profile(lines, day)
    out = publish_partition(profile, table, day, table_location(spark, table), "orc", files)
    expire_partition(spark, table, day, retention_days)
    return out


def interest_profile_named(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The daily profile with descriptive column names chosen by dimension."""
    day = resolve_as_of(spark, root, as_of)
    profile = itr.daily_interest_profile(_lines(spark, root), day)
    label = {d: f"{d}_interest_tag" for d in PROFILE_DIMENSIONS}
    label["brand_id"] = "brand_interest_tag"
    label["search_word"] = "search_word_tag"
    return profile.withColumnsRenamed(
        {itr.profile_column(h, d): f"{h}_{label[d]}" for h, _ in HORIZONS for d in PROFILE_DIMENSIONS}
    )


def interest_profile_dated_table(
    spark: SparkSession, root: str, as_of: str | None = None, prefix: str = "user_interest_profile_"
) -> DataFrame:
    """Save the day's profile as its own table named ``prefix + yyyyMMdd``, replacing it."""
    day = resolve_as_of(spark, root, as_of)
    table = f"{prefix}{compact_day(day)}"
    profile = itr.daily_interest_profile(_lines(spark, root), day)
    return replace_table(profile, table, table_location(spark, table))


def device_interest_profile(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The daily profile keyed by device and user instead of user alone."""
    day = resolve_as_of(spark, root, as_of)
    return itr.daily_interest_profile(_lines(spark, root), day, keys=("device_id", "user_pin"))


def horizon_interest_profile(
    spark: SparkSession, root: str, as_of: str | None = None, lookback: int = 30
) -> DataFrame:
    """Ranked tags per user and dimension for the ``lookback + 1`` days ending at D."""
    day = resolve_as_of(spark, root, as_of)
    return itr.single_horizon_profile(_lines(spark, root), day, lookback)


def merge_weighted_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every user's tag lists merged per dimension over the whole log."""
    kept = kept_lines(_lines(spark, root), keep=())
    return tags.merge_weighted_tags(kept)


def user_tag_weights(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per user, dimension and tag: sums in the long, mid and short horizons."""
    day = resolve_as_of(spark, root, as_of)
    return itr.user_tag_weights(_lines(spark, root), day)


def user_raw_history(spark: SparkSession, root: str, as_of: str | None = None, lookback: int = 30) -> DataFrame:
    """Each user's raw field values over one horizon, repeats included."""
    day = resolve_as_of(spark, root, as_of)
    return itr.raw_history(_lines(spark, root), day, lookback)


def interest_daily_tag_sums(
    spark: SparkSession, root: str, table: str = "interest_daily_tag_sums", location: str | None = None
) -> DataFrame:
    """Write per-day tag sums of all days to a ``dt``-partitioned table and return it."""
    sums = daily_tag_sums(_lines(spark, root))
    ensure_partitioned_table(spark, table, sums.schema, location=location or table_location(spark, table))
    overwrite_days(sums, table, registered_days(spark, table))
    return spark.table(table).select("dt", "user_pin", "dim", "tag", "weight", "tokens")


def daily_tag_sums(lines: DataFrame) -> DataFrame:
    """Per ``dt, user_pin, dim, tag``: summed weight and valid token count."""
    return tags.tag_sums(kept_lines(lines), keys=("dt", "user_pin"))


def log_days(lines: DataFrame) -> list[str]:
    """The distinct days of log lines, a few hundred strings."""
    return sorted(r["dt"] for r in lines.select("dt").distinct().collect())


def tag_token_audit(
    spark: SparkSession, root: str, quarantine: str = "interest_token_quarantine", location: str | None = None
) -> DataFrame:
    """Every token of kept lines with its validity and parsed tag and weight.

    Invalid tokens are also written, with their line's day and user, to a
    quarantine table partitioned by ``dt``.
    """
    lines = _lines(spark, root)
    audit = tags.all_tokens(kept_lines(lines), ("dt", "user_pin"))
    audit = audit.select("dt", "user_pin", "dim", "token", "valid", "tag", "weight")
    bad = audit.where(~F.col("valid")).select("user_pin", "dim", "token", "dt")
    ensure_partitioned_table(spark, quarantine, bad.schema, location=location or table_location(spark, quarantine))
    overwrite_days(bad, quarantine, log_days(lines))
    return audit


def interest_log_parse(
    spark: SparkSession,
    root: str,
    table: str = "interest_parsed",
    quarantine: str = "interest_rejected",
    days: list[str] | None = None,
) -> DataFrame:
    """Split raw lines into nine named fields; lines without nine fields go to quarantine.

    Both tables are partitioned by ``dt``; each day present in the input (or
    listed in ``days``) is replaced in both, so reparsing is idempotent.
    Returns the parsed rows read back.
    """
    lines = _lines(spark, root)
    if days:
        lines = lines.where(F.col("dt").isin(days))
    days = days or log_days(lines)
    parsed = parse_log_lines(lines)
    good = parsed.where(F.col("field_count") == 9).select(
        "file_name", *[F.get("fields", i).alias(n) for i, n in enumerate(LINE_FIELDS)], "dt"
    )
    bad = parsed.where(F.col("field_count") != 9).select("file_name", "line", "field_count", "dt")
    for df, name in ((good, table), (bad, quarantine)):
        ensure_partitioned_table(spark, name, df.schema, location=table_location(spark, name))
        overwrite_days(df, name, days)
    return spark.table(table).where(F.col("dt").isin(days)).select("dt", "file_name", *LINE_FIELDS)


def interest_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per log day: lines, usable and malformed lines, empty-user and repeated lines, token validity.

    Tokens are counted where the lines are read. Only the counts and a 256-bit
    digest of each line are shuffled, by which repeated lines are found.
    """
    kept = F.size("_f") == len(LINE_FIELDS)
    pieces = F.flatten(F.transform(F.slice("_f", 3, len(LINE_FIELDS) - 2), lambda d: F.split(d, ",")))
    non_empty = F.filter(pieces, lambda t: t != "")
    valid = F.size(F.filter(non_empty, lambda t: t.rlike(TOKEN_PATTERN)))
    counted = _lines(spark, root).select("dt", "file_name", F.sha2("line", 256).alias("digest"), line_fields("line").alias("_f"))
    per_line = counted.select(
        "dt",
        "file_name",
        "digest",
        kept.alias("kept"),
        (kept & (F.get("_f", 1) == "")).alias("empty_user"),
        F.when(kept, valid).otherwise(0).alias("valid"),
        F.when(kept, F.size(non_empty) - valid).otherwise(0).alias("invalid"),
    ).groupBy("dt", "file_name", "digest", "kept", "empty_user", "valid", "invalid").agg(F.count("*").alias("n"))
    n = F.col("n")
    return per_line.groupBy("dt").agg(
        F.sum(n).alias("lines"),
        F.sum(F.when(F.col("kept"), n).otherwise(0)).alias("kept_lines"),
        F.sum(F.when(~F.col("kept"), n).otherwise(0)).alias("bad_field_count"),
        F.sum(F.when(F.col("empty_user"), n).otherwise(0)).alias("empty_user_lines"),
        F.sum(n - 1).alias("repeated_lines"),
        F.sum(F.col("valid") * n).cast("bigint").alias("valid_tokens"),
        F.sum(F.col("invalid") * n).cast("bigint").alias("invalid_tokens"),
    )


def _hours_after_day_start(ts: str = "landed_at", dt: str = "dt"):
    """Micro-seconds from ``dt`` 00:00 UTC to ``ts``, independent of the session time zone."""
    day_start = F.unix_date(F.to_date(F.col(dt), "yyyy-MM-dd")).cast("bigint") * 86_400_000_000
    return F.unix_micros(F.col(ts)) - day_start


_HOUR = 3_600_000_000


def late_file_report(spark: SparkSession, root: str, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Files whose latest row landed more than 48 hours after the start of their day (UTC)."""
    files = _lines(spark, root).groupBy("dt", "file_name").agg(
        F.max("landed_at").alias("landed_at"), F.count("*").alias("lines")
    )
    delay = _hours_after_day_start()
    return files.where(delay > late_after_hours * _HOUR).select(
        "dt",
        "file_name",
        "landed_at",
        F.floor(delay / _HOUR).cast("bigint").alias("delay_hours"),
        "lines",
    )


def interest_day_coverage(
    spark: SparkSession, root: str, as_of: str | None = None, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Per calendar day of the 366-day window: lines, usable lines, files and late lines."""
    day = resolve_as_of(spark, root, as_of)
    lines = _lines(spark, root).where(in_window(day, LONGEST_LOOKBACK))
    late = _hours_after_day_start() > late_after_hours * _HOUR
    stats = parse_log_lines(lines).groupBy("dt").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("field_count") == 9).alias("kept_lines"),
        F.countDistinct("file_name").alias("files"),
        F.count_if(late).alias("late_lines"),
    )
    calendar = spark.range(LONGEST_LOOKBACK + 1).select(
        F.date_format(F.date_sub(F.lit(day).cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("dt"),
        F.col("id").cast("int").alias("days_before"),
    )
    return calendar.join(stats, "dt", "left").select(
        "dt",
        "days_before",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "kept_lines", "files", "late_lines")],
    )


def top_tags_per_dimension(spark: SparkSession, root: str, as_of: str | None = None, k: int = 100) -> DataFrame:
    """The ``k`` heaviest tags of each dimension over the long horizon."""
    day = resolve_as_of(spark, root, as_of)
    valid = tags.valid_tokens(_kept_long(spark, root, day, keep=()), ("user_pin",))
    per_tag = valid.groupBy("dim", "tag").agg(
        F.sum("weight").alias("weight"), F.countDistinct("user_pin").alias("users")
    )
    top = top_k_per_group(per_tag, ["dim"], [F.desc("weight"), F.col("tag")], k, spread_by=["tag"])
    return top.select("dim", "rank", "tag", "weight", "users")


def interest_user_reach(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Distinct users showing each tag in the long, mid and short horizons."""
    day = resolve_as_of(spark, root, as_of)
    valid = tags.valid_tokens(_kept_long(spark, root, day), ("dt", "user_pin"))
    # One row per (dim, tag, user) with the user's latest day first, then counts per horizon.
    latest = valid.groupBy("dim", "tag", "user_pin").agg(F.max("dt").alias("last"))
    mid, short = shift_day(day, -90), shift_day(day, -30)
    return latest.groupBy("dim", "tag").agg(
        F.count("*").alias("users_long"),
        F.count_if(F.col("last") >= mid).alias("users_mid"),
        F.count_if(F.col("last") >= short).alias("users_short"),
    )


def tag_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, dimension and tag: summed weight and distinct users."""
    per_user = tags.tag_sums(kept_lines(_lines(spark, root)), ("dt", "user_pin"))
    return per_user.groupBy("dt", "dim", "tag").agg(F.sum("weight").alias("weight"), F.count("*").alias("users"))


def tag_spikes(spark: SparkSession, root: str, min_users: int = 5, factor: int = 3) -> DataFrame:
    """Tags that more than ``factor`` times as many users show on a day as on an average day of the four weeks before.

    Days without the tag count as zero, so the average is the sum over a range
    of 28 calendar days, compared as whole numbers. The log's first 28 days only
    serve as history.
    """
    lines = _lines(spark, root)
    kept = kept_lines(lines).where("user_pin <> ''")
    shown = tags.valid_tokens(kept, ("dt", "user_pin")).select("dt", "dim", "tag", "user_pin").distinct()
    number = F.datediff(F.to_date("dt"), F.lit("1970-01-01").cast("date"))
    daily = shown.groupBy("dt", "dim", "tag").agg(F.count("*").alias("users")).withColumn("_day", number)
    before = Window.partitionBy("dim", "tag").orderBy("_day").rangeBetween(-28, -1)
    first = lines.agg(F.min("dt").alias("dt")).select(number.alias("_first"))
    return (
        daily.withColumn("_sum", F.coalesce(F.sum("users").over(before), F.lit(0)))
        .where((F.col("users") >= min_users) & (F.col("users") * 28 > F.col("_sum") * factor))
        .join(F.broadcast(first), F.col("_day") >= F.col("_first") + 28)  # one row
        .select("dt", "dim", "tag", "users", (F.col("_sum") / 28).alias("daily_average"))
    )


def tag_momentum(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each tag's short-horizon daily average relative to its long-horizon daily average."""
    day = resolve_as_of(spark, root, as_of)
    valid = tags.valid_tokens(_kept_long(spark, root, day), ("dt",))
    short = F.col("dt") >= shift_day(day, -30)
    sums = valid.groupBy("dim", "tag").agg(
        F.coalesce(F.sum(F.when(short, F.col("weight"))), F.lit(0)).alias("short_weight"),
        F.sum("weight").alias("long_weight"),
    )
    momentum = F.when(
        F.col("long_weight") != 0,
        (F.col("short_weight") / F.lit(31.0)) / (F.col("long_weight") / F.lit(366.0)),
    )
    return sums.withColumn("momentum", momentum)


def user_activity_days(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Per user: active days per horizon, line count and first and last active day."""
    day = resolve_as_of(spark, root, as_of)
    kept = _kept_long(spark, root, day)
    per_day = kept.groupBy("user_pin", "dt").agg(F.count("*").alias("n"))
    mid, short = shift_day(day, -90), shift_day(day, -30)
    return per_day.groupBy("user_pin").agg(
        F.count("*").cast("int").alias("days_long"),
        F.count_if(F.col("dt") >= mid).cast("int").alias("days_mid"),
        F.count_if(F.col("dt") >= short).cast("int").alias("days_short"),
        F.sum("n").alias("lines_long"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first activity: how many of its users are active in each later month.

    Months without any activity count 0, up to the last month with an active
    user. Users without an id are left out.
    """
    month = F.substring("dt", 1, 7)
    active = kept_lines(_lines(spark, root)).where("user_pin <> ''").select("user_pin", month.alias("month"))
    # A user's months are as few as the log's.
    months = active.groupBy("user_pin").agg(F.collect_set("month").alias("months"))
    number = lambda m: F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")
    counts = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("n"))
        .withColumn("since", number("month") - number("cohort_month"))
    )
    cohorts = counts.groupBy("cohort_month").agg(
        F.max(number("month")).alias("last"), F.map_from_entries(F.collect_list(F.struct("since", "n"))).alias("active")
    )
    last = F.max("last").over(Window.partitionBy())  # over one row per month
    share = F.col("active_users") / F.col("cohort_users")
    return (
        cohorts.withColumn("last", last)
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), F.col("last") - number("cohort_month"))))
        .select(
            "cohort_month",
            "months_since",
            F.try_element_at("active", F.lit(0)).alias("cohort_users"),
            F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0)).alias("active_users"),
        )
        .withColumn("retention", share)
    )


def top_active_users(spark: SparkSession, root: str, as_of: str | None = None, k: int = 100) -> DataFrame:
    """The ``k`` users with most kept lines in the long horizon."""
    day = resolve_as_of(spark, root, as_of)
    kept = _kept_long(spark, root, day)
    per_user = kept.groupBy("user_pin").agg(
        F.count("*").alias("lines"),
        F.countDistinct("dt").alias("days"),
        F.countDistinct("device_id").alias("devices"),
    )
    top = per_user.orderBy(F.desc("lines"), "user_pin").limit(k)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("lines"), "user_pin"))
    ).select("rank", "user_pin", "lines", "days", "devices")


def device_user_switch(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Devices seen with two or more non-empty accounts in the long horizon."""
    day = resolve_as_of(spark, root, as_of)
    kept = _kept_long(spark, root, day).where(F.col("user_pin") != "")
    pairs = kept.groupBy("device_id", "user_pin").agg(F.count("*").alias("n"))
    return (
        pairs.groupBy("device_id")
        .agg(
            F.count("*").alias("users"),
            F.sort_array(F.collect_list("user_pin")).alias("pins"),
            F.sum("n").alias("lines"),
        )
        .where(F.col("users") >= 2)
    )


def user_interest_drift(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Users whose top short-horizon tag in a dimension differs from their top long-horizon tag."""
    day = resolve_as_of(spark, root, as_of)
    sums = tags.windowed_tag_sums(
        _kept_long(spark, root, day),
        ["user_pin"],
        [("long", None), ("short", F.col("dt") >= shift_day(day, -30))],
        markers=False,
    )
    heaviest = lambda w: F.min(F.when(F.col(w).isNotNull(), F.struct((-F.col(w)).alias("neg"), "tag")))
    tops = sums.groupBy("user_pin", "dim").agg(heaviest("w_short").alias("s"), heaviest("w_long").alias("l"))
    return tops.where(F.col("s.tag") != F.col("l.tag")).select(
        "user_pin",
        "dim",
        F.col("s.tag").alias("top_short"),
        (-F.col("s.neg")).alias("short_weight"),
        F.col("l.tag").alias("top_long"),
        (-F.col("l.neg")).alias("long_weight"),
    )


def _daily_state(spark: SparkSession, root: str, days: list[str]) -> tuple[DataFrame, DataFrame]:
    """Tag sums and present users per day, for the profiles of ``days``; days that all of them treat alike are one."""
    lines = _lines(spark, root).where(F.col("dt").between(shift_day(min(days), -LONGEST_LOOKBACK), max(days)))
    kept = kept_lines(lines).withColumn("dt", itr.merged_days(days))
    return tags.tag_sums(kept, ("user_pin",), within=("dt",)), kept.select("user_pin", "dt").distinct()


def interest_profiles(spark: SparkSession, root: str, days: list[str]) -> DataFrame:
    """The interest profiles of a few days under ``dt``, from one reading of the log."""
    return itr.profiles_from_daily_state(*_daily_state(spark, root, days), days).withColumnRenamed("as_of", "dt")


def interest_profile_diff(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Users added, removed or changed between the profiles of D - 1 and D.

    Both profiles follow from the same sums, made side by side.
    """
    day = resolve_as_of(spark, root, as_of)
    prev = shift_day(day, -1)
    profile = F.struct(*PROFILE_COLUMNS)
    of_day = lambda d: F.first(F.when(F.col("dt") == d, profile), ignorenulls=True)
    both = (
        interest_profiles(spark, root, [prev, day])
        .groupBy("user_pin")
        .agg(of_day(day).alias("a"), of_day(prev).alias("b"))
    )
    changed = sum(
        (F.col(f"a.{c}") != F.col(f"b.{c}")).cast("int") for c in PROFILE_COLUMNS
    )
    out = both.select(
        "user_pin",
        F.when(F.col("b").isNull(), F.lit("added"))
        .when(F.col("a").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
        .alias("status"),
        F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), changed).cast("int").alias("changed_columns"),
    )
    return out.where((F.col("status") != "changed") | (F.col("changed_columns") > 0))


def interest_profile_backfill(
    spark: SparkSession,
    root: str,
    first: str | None = None,
    last: str | None = None,
    table: str = "interest_profile_backfill",
    location: str | None = None,
    resume: bool = True,
    retention_days: int | None = RETENTION_DAYS,
) -> DataFrame:
    """Rebuild the profile partitions of ``first .. last``, applying retention for each day.

    ``last`` defaults to D and ``first`` to the oldest day retention keeps
    (``last - retention_days + 1``); ``retention_days=None`` keeps every day.
    The log is read once: tag sums and presence for every day any rebuilt
    profile needs are kept in the shared folder, with the sums of a user and
    dimension in one bucket, so that no day moves them again. From that state
    one day after the other is published, each followed by the retention rule,
    so a stopped run leaves its finished days in place. A restart skips days already built from the same log, unless ``resume`` is off.
    Returns the rows of the rebuilt days with ``dt``.
    """
    end = resolve_as_of(spark, root, last)
    days = day_range(first or shift_day(end, 1 - (retention_days or RETENTION_DAYS)), end)
    target = location or table_location(spark, table)
    marks = input_marks([_lines(spark, root)], root, days, LONGEST_LOOKBACK)
    done = built_days(spark, table, marks) if resume else set()
    if done:
        # Days that retention drops again stay built; others count only while registered.
        kept = set(registered_days(spark, table))
        done = {d for d in done if d in kept or (retention_days and d <= shift_day(end, -retention_days))}
    todo = [d for d in days if d not in done]
    forget_built(spark, table, todo)
    if todo:
        sums, presence = _daily_state(spark, root, todo)
        presence, state = presence.checkpoint(), f"{table}_state_{uuid.uuid4().hex}"
        sums = bucketed_table(sums, state, table_location(spark, state), ["user_pin", "dim"], tags.token_partitions(_lines(spark, root)))
    for day in days:
        if day in todo:
            publish_partition(itr.profile_from_daily_state(sums, presence, day), table, day, target, "parquet", None, False)
            if day in marks:
                record_built(spark, table, day, marks[day])
        if retention_days is not None:
            expire_partition(spark, table, day, retention_days)
    if todo:
        spark.sql(f"DROP TABLE {state}")
    # Retention removes days older than the range's last week; read every
    # rebuilt day from its files so the result covers the whole range.
    out = spark.read.parquet(target).where(F.col("dt").cast("string").isin(days))
    return out.select(F.col("dt").cast("string").alias("dt"), "user_pin", *PROFILE_COLUMNS)


# Brand pairs held by most users in the long horizon.
BRAND_PAIRS_SQL = (
    f"WITH {_LONG_KEPT}, tok AS ({valid_tokens_sql('kept', 'dt, user_pin')}),\n"
    "b AS (SELECT DISTINCT user_pin, tag FROM tok WHERE dim = 'brand_id' AND user_pin <> ''),\n"
    "p AS (SELECT x.tag AS brand_a, y.tag AS brand_b, count(*) AS users FROM b x JOIN b y "
    "ON x.user_pin = y.user_pin AND x.tag < y.tag GROUP BY x.tag, y.tag)\n"
    "SELECT CAST(row_number() OVER (ORDER BY users DESC, brand_a, brand_b) AS INTEGER) AS rank, "
    "brand_a, brand_b, users FROM p ORDER BY users DESC, brand_a, brand_b LIMIT $k"
)


def _pair_counts(holders: DataFrame) -> DataFrame:
    """Users per brand pair (a < b) from distinct (user, brand) rows, partially aggregated."""
    x, y = holders.alias("x"), holders.alias("y")
    return (
        x.join(y, (F.col("x.user_pin") == F.col("y.user_pin")) & (F.col("x.brand") < F.col("y.brand")))
        .groupBy(F.col("x.brand").alias("brand_a"), F.col("y.brand").alias("brand_b"))
        .agg(F.count("*").alias("users"))
    )


def brand_cooccurrence(
    spark: SparkSession, root: str, as_of: str | None = None, k: int = 100, seed_brands: int = 200
) -> DataFrame:
    """The ``k`` brand pairs held by most (non-empty) users in the long horizon.

    Exact, with frequency pruning: a pair is held by at most as many users as
    hold its rarer brand. The pairs among the ``seed_brands`` most widely held
    brands give a lower bound on the k-th pair count; only brands held by at
    least that many users can belong to a top pair, so the self-join on the
    user runs over those brands only and a user's long tail of rare brands
    never forms pairs.
    """
    day = resolve_as_of(spark, root, as_of)
    kept = _kept_long(spark, root, day, keep=()).where(F.col("user_pin") != "")
    holders = (
        tags.valid_tokens(kept, ("user_pin",), dims=("brand_id",))
        .select("user_pin", F.col("tag").alias("brand"))
        .distinct()
        .checkpoint()
    )
    reach = holders.groupBy("brand").agg(F.count("*").alias("holders"))
    seeds = reach.orderBy(F.desc("holders"), "brand").limit(max(seed_brands, 2)).select("brand")
    seed_pairs = _pair_counts(holders.join(seeds, "brand", "left_semi"))
    kth = seed_pairs.orderBy(F.desc("users")).limit(k).agg(F.count("*").alias("n"), F.min("users").alias("low")).first()
    bound = kth["low"] if kth["n"] == k else 1
    frequent = reach.where(F.col("holders") >= bound).select("brand")
    pairs = _pair_counts(holders.join(frequent, "brand", "left_semi")).where(F.col("users") >= bound)
    order = [F.desc("users"), "brand_a", "brand_b"]
    top = pairs.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "brand_a", "brand_b", "users"
    )


def approx_distinct_tags_per_dimension(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """HyperLogLog estimate of distinct valid tags per dimension and horizon, 0 without valid tags."""
    day = resolve_as_of(spark, root, as_of)
    valid = tags.valid_tokens(_kept_long(spark, root, day), ("dt",))
    preds = itr.horizon_predicates(day)
    # DataSketches HLL with 2^16 buckets: about 0.4% relative standard error,
    # and each task ships one fixed-size sketch per dimension and horizon.
    est = valid.groupBy("dim").agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(F.when(p, F.col("tag")), 16)).alias(h) for h, p in preds]
    )
    dims = spark.createDataFrame([(d,) for d in DIMENSIONS], "dim string").join(est, "dim", "left")
    return dims.unpivot(["dim"], [h for h, _ in preds], "horizon", "tags_est").select(
        "dim", "horizon", F.coalesce("tags_est", F.lit(0)).cast("double").alias("tags_est")
    )


def approx_top_search_words(
    spark: SparkSession, root: str, as_of: str | None = None, k: int = 100, capacity: int = 4000
) -> DataFrame:
    """Heaviest search words of the long horizon from a mergeable weighted summary.

    No exact per-word total is built: each task keeps at most ``capacity``
    counters, so estimates are within ``total / capacity`` of the true weight.
    """
    day = resolve_as_of(spark, root, as_of)
    words = tags.valid_tokens(_kept_long(spark, root, day, keep=()), ("user_pin",), dims=("search_word",))
    top = sk.heavy_hitters(words.select("tag", "weight"), "tag", "weight", capacity=capacity, keep=k)
    return top.select("tag", "weight_est")


def interest_profile_incremental(
    spark: SparkSession,
    root: str,
    as_of: str | None = None,
    sums_table: str = "interest_state_sums",
    presence_table: str = "interest_state_presence",
    table: str = "interest_profile_incremental",
) -> DataFrame:
    """Publish the day's profile from stored daily state instead of 366 days of raw log.

    The state is the per-day tag-sum table, a per-day table of users with a
    kept line, and a mark of the log that each day was computed from: its
    folder, number of lines and latest landing time. A day whose mark differs
    from the log as it is now, because files landed late, lines were withdrawn
    or another folder is read, is computed again. The profile then reads only
    the state.
    """
    day = resolve_as_of(spark, root, as_of)
    lines = _lines(spark, root)
    marks_table = f"{sums_table}_marks"
    window = day_range(shift_day(day, -LONGEST_LOOKBACK), day)
    mark = [F.lit(root).alias("root"), F.count("*").alias("lines"), F.max("landed_at").cast("string").alias("landed")]
    # Reads two narrow columns of the log and gives one row per day.
    now = lines.where(F.col("dt").isin(window)).groupBy("dt").agg(*mark).select("root", "lines", "landed", "dt").collect()
    marks = spark.createDataFrame(now, "root string, lines long, landed string, dt string")

    def state(days: list[str]) -> tuple[DataFrame, DataFrame]:
        kept = kept_lines(lines.where(F.col("dt").isin(days)))
        sums = tags.tag_sums(kept, ("dt", "user_pin"))
        return sums.select("user_pin", "dim", "tag", "weight", "tokens", "dt"), kept.select("user_pin", "dt").distinct()

    names = (sums_table, presence_table, marks_table)
    for df, name in zip((*state([day]), marks), names):
        ensure_partitioned_table(spark, name, df.schema, location=table_location(spark, name))
    before = {tuple(r) for r in spark.table(marks_table).select("root", "lines", "landed", "dt").collect()}
    changed = {r["dt"] for r in now if tuple(r) not in before} | ({r[3] for r in before} - {r["dt"] for r in now})
    todo = sorted(changed & set(window))
    if todo:
        # The marks come last, so a stopped run leaves its days to be computed again.
        for df, name in zip((*state(todo), marks.where(F.col("dt").isin(todo))), names):
            overwrite_days(df, name, todo)
    sums = spark.table(sums_table).where(F.col("dt").isin(window)).select("user_pin", "dim", "tag", "weight", "dt")
    sums = sums.repartition(tags.token_partitions(lines), "user_pin", "dim")
    profile = itr.profile_from_daily_state(sums, spark.table(presence_table), day)
    return publish_partition(profile, table, day, table_location(spark, table), rebalance=False)


def upsert_daily_sums(all_lines: DataFrame, increment: DataFrame, table: str) -> DataFrame:
    """Merge newly landed rows into the per-day tag-sum table.

    Every day present in ``increment`` is recomputed from all rows of that day
    and replaces its partition; other days are untouched. The day list is the
    increment's distinct ``dt`` values, a few hundred strings at most. Running
    it twice, or again after a stop, gives the same table.
    """
    days = sorted(r["dt"] for r in increment.select("dt").distinct().collect())
    if days:
        sums = daily_tag_sums(all_lines.where(F.col("dt").isin(days)))
        overwrite_days(sums, table, days)
    return all_lines.sparkSession.table(table).select("dt", "user_pin", "dim", "tag", "weight", "tokens")


def expire_profile(spark: SparkSession, table: str, as_of: str, days: int = RETENTION_DAYS) -> DataFrame:
    """Apply the retention rule for ``as_of`` and return ``dt, rows`` of the partitions left."""
    expire_partition(spark, table, as_of, days)
    return partition_row_counts(spark, table)


def repair_profile_table(spark: SparkSession, table: str) -> DataFrame:
    """Register every ``dt=`` folder under the table's location; return ``dt, rows`` per partition."""
    recover_partitions(spark, table)
    return partition_row_counts(spark, table)


# Ranked merged tags per user and dimension over all days.
MERGED_TAGS_SQL = (
    f"WITH {_ALL_KEPT},\n"
    "users AS (SELECT DISTINCT user_pin FROM kept),\n"
    "dims AS (SELECT unnest(['brand_id', 'cid1', 'cid2', 'cid3', 'blc', 'product', 'search_word']) AS dim),\n"
    f"s AS (SELECT user_pin, dim, tag, CAST(sum(weight) AS BIGINT) AS w FROM ({valid_tokens_sql('kept', 'dt, user_pin')}) "
    "GROUP BY user_pin, dim, tag),\n"
    "l AS (SELECT user_pin, dim, list(tag || ';' || CAST(w AS VARCHAR) ORDER BY w DESC, tag) AS tags FROM s GROUP BY user_pin, dim)\n"
    "SELECT u.user_pin, d.dim, coalesce(l.tags, CAST([] AS VARCHAR[])) AS tags FROM users u CROSS JOIN dims d "
    "LEFT JOIN l ON l.user_pin = u.user_pin AND l.dim = d.dim"
)

# Every non-empty token of kept lines with its parse.
TOKEN_AUDIT_SQL = (
    f"WITH {_ALL_KEPT}\n"
    f"SELECT dt, user_pin, dim, token, regexp_matches(token, '{TOKEN_RE}') AS valid, "
    f"CASE WHEN regexp_matches(token, '{TOKEN_RE}') THEN regexp_extract(token, '{TOKEN_RE}', 1) END AS tag, "
    f"CASE WHEN regexp_matches(token, '{TOKEN_RE}') THEN CAST(regexp_extract(token, '{TOKEN_RE}', 2) AS BIGINT) END AS weight "
    f"FROM ({tokens_sql('kept', 'dt, user_pin')}) WHERE token <> ''"
)

# Parsed nine-field lines.
LOG_PARSE_SQL = (
    f"WITH {_ALL_KEPT} SELECT dt, file_name, device_id, user_pin, brand_id, cid1, cid2, cid3, blc, product, "
    "search_word FROM kept"
)

# Raw field values per user over the 31-day window.
RAW_HISTORY_SQL = (
    f"WITH kept AS ({kept_lines_sql(_window_sql(30))})\n"
    "SELECT user_pin, count(*) AS lines, "
    + ", ".join(f"list_sort(list({d})) AS {d}" for d in ("brand_id", "cid1", "cid2", "cid3", "blc", "product", "search_word"))
    + " FROM kept GROUP BY user_pin"
)


def _named_profile_sql() -> str:
    label = {d: f"{d}_interest_tag" for d in PROFILE_DIMENSIONS}
    label["brand_id"] = "brand_interest_tag"
    label["search_word"] = "search_word_tag"
    cols = ", ".join(
        f"{itr.profile_column(h, d)} AS {h}_{label[d]}" for h, _ in HORIZONS for d in PROFILE_DIMENSIONS
    )
    return f"SELECT user_pin, {cols} FROM ({INTEREST_PROFILE_SQL})"


# Daily profile with descriptive names.
NAMED_PROFILE_SQL = _named_profile_sql()

# Users whose top short-horizon tag differs from their top long-horizon tag.
INTEREST_DRIFT_SQL = (
    f"WITH {_LONG_KEPT}, tok AS ({valid_tokens_sql('kept', 'dt, user_pin')}),\n"
    "l AS (SELECT user_pin, dim, tag, CAST(sum(weight) AS BIGINT) AS w FROM tok GROUP BY ALL),\n"
    "s AS (SELECT user_pin, dim, tag, CAST(sum(weight) AS BIGINT) AS w FROM tok "
    "WHERE dt >= CAST(DATE '$as_of' - 30 AS VARCHAR) GROUP BY ALL),\n"
    "lt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_pin, dim ORDER BY w DESC, tag) AS rn FROM l) WHERE rn = 1),\n"
    "st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_pin, dim ORDER BY w DESC, tag) AS rn FROM s) WHERE rn = 1)\n"
    "SELECT st.user_pin, st.dim, st.tag AS top_short, st.w AS short_weight, lt.tag AS top_long, lt.w AS long_weight "
    "FROM st JOIN lt USING (user_pin, dim) WHERE st.tag <> lt.tag"
)


def _diff_sql() -> str:
    now = INTEREST_PROFILE_SQL
    before = INTEREST_PROFILE_SQL.replace("$as_of", "$prev")
    changed = " + ".join(f"CAST(a.{c} <> b.{c} AS INTEGER)" for c in PROFILE_COLUMNS)
    return (
        f"WITH a AS ({now}), b AS ({before}),\n"
        "d AS (SELECT coalesce(a.user_pin, b.user_pin) AS user_pin, "
        "CASE WHEN b.user_pin IS NULL THEN 'added' WHEN a.user_pin IS NULL THEN 'removed' ELSE 'changed' END AS status, "
        f"CASE WHEN a.user_pin IS NOT NULL AND b.user_pin IS NOT NULL THEN CAST({changed} AS INTEGER) END AS changed_columns "
        "FROM a FULL OUTER JOIN b ON a.user_pin = b.user_pin)\n"
        "SELECT * FROM d WHERE status <> 'changed' OR changed_columns > 0"
    )


# Users added, removed or changed between the profiles of $prev and $as_of.
PROFILE_DIFF_SQL = _diff_sql()
