"""What is known of each account: its master profile, interests of sessions without a login, lost entity links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilesmith.config import ATTRIBUTES, LONGEST_LOOKBACK, PROFILE_DIMENSIONS
from profilesmith.functions.attributes import first_value
from profilesmith.operators import interest as itr
from profilesmith.operators import tags
from profilesmith.plans.context import audience_inputs, resolve_as_of
from profilesmith.plans.sql import kept_lines_sql, valid_tokens_sql
from profilesmith.sources.interest_log import read_log_lines
from profilesmith.sources.tables import snapshot

_LONG = f"dt BETWEEN CAST(DATE '$as_of' - {LONGEST_LOOKBACK} AS VARCHAR) AND '$as_of'"
_KEPT = f"kept AS ({kept_lines_sql(_LONG)})"
MASTER_LISTS = ("devices", "entities", *ATTRIBUTES, *PROFILE_DIMENSIONS)


def _list_sql(name: str) -> str:
    """Scalar list of one column of the master profile for account ``a.user_pin``."""
    return f"coalesce((SELECT l FROM f WHERE f.user_pin = a.user_pin AND f.field = '{name}'), []) AS {name}"


# One row per account of any source, each list looked up on its own.
MASTER_PROFILE_SQL = (
    f"WITH {_KEPT}, d AS (SELECT * FROM device_user WHERE dt = '$as_of'), p AS (SELECT * FROM user_profile WHERE dt = '$as_of'),\n"
    "a AS (SELECT pin AS user_pin FROM d UNION SELECT user_pin FROM p UNION SELECT user_pin FROM kept),\n"
    "s AS (SELECT user_pin, dim, tag, sum(weight)::BIGINT AS w FROM "
    f"({valid_tokens_sql('kept', 'user_pin')}) GROUP BY user_pin, dim, tag),\n"
    "v AS (SELECT pin AS user_pin, 'devices' AS field, device_id AS v FROM d\n"
    "UNION SELECT d.pin, 'entities', e.bpin FROM d JOIN entity_device e ON e.dt = d.dt AND e.device_id = d.device_id\n"
    + "".join(f"UNION SELECT user_pin, '{a}', {a}['value'][1] FROM p\n" for a in ATTRIBUTES)
    + "),\n"
    "f AS (SELECT user_pin, field, list(v ORDER BY v) AS l FROM v WHERE v IS NOT NULL GROUP BY user_pin, field\n"
    "UNION ALL SELECT user_pin, dim, list(tag || ';' || w ORDER BY w DESC, tag) FROM s GROUP BY user_pin, dim)\n"
    f"SELECT user_pin, {', '.join(map(_list_sql, MASTER_LISTS))} FROM a WHERE user_pin <> ''"
)

# Each line without an account goes to the main account of its device's latest day with one.
LOGGED_OUT_SQL = (
    f"WITH {_KEPT},\n"
    "o AS (SELECT device_id, dt, user_pin FROM kept WHERE user_pin <> '' AND device_id <> '' GROUP BY device_id, dt, user_pin\n"
    "QUALIFY row_number() OVER (PARTITION BY device_id, dt ORDER BY count(*) DESC, user_pin) = 1),\n"
    f"t AS ({valid_tokens_sql('kept', 'dt, device_id, user_pin')}),\n"
    "g AS (SELECT o.user_pin, t.dim, t.tag, 0 AS own, t.weight AS gained FROM t ASOF JOIN o ON t.device_id = o.device_id AND t.dt >= o.dt\n"
    "WHERE t.user_pin = '' UNION ALL SELECT user_pin, dim, tag, weight, 0 FROM t WHERE user_pin <> '')\n"
    "SELECT user_pin, dim, tag, sum(own)::BIGINT AS own_weight, sum(gained)::BIGINT AS gained_weight FROM g GROUP BY ALL"
)

# Accounts for links whose device id leads to none on the day itself.
LINK_REPAIR_SQL = """
WITH o AS (SELECT DISTINCT device_id, pin, dt FROM device_user WHERE dt <= '$as_of' AND pin <> ''),
a AS (SELECT pin AS user_pin FROM o UNION SELECT user_pin FROM user_profile WHERE dt <= '$as_of' AND user_pin <> ''),
l AS (SELECT DISTINCT bpin, device_id FROM entity_device WHERE dt = '$as_of' AND bpin IS NOT NULL AND device_id <> ''
  AND NOT EXISTS (FROM o WHERE o.dt = '$as_of' AND o.device_id = entity_device.device_id))
SELECT bpin, device_id, device_id AS user_pin, 'account' AS matched_by, NULL AS mapped_on FROM l WHERE device_id IN (FROM a)
UNION ALL
SELECT DISTINCT l.bpin, l.device_id, o.pin, 'device', o.dt FROM l JOIN o ON lower(o.device_id) = lower(l.device_id)
WHERE l.device_id NOT IN (FROM a) AND o.dt = (SELECT max(dt) FROM o x WHERE lower(x.device_id) = lower(l.device_id))
"""


def user_master_profile(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One row per account found in any source, with its devices, entities, attribute values and ranked interests.

    Each source is first reduced to one list per account and column. These
    lists, and a mark for accounts without any, are then put together in one
    grouping instead of a chain of outer joins; what is missing is ``[]``.
    """
    day = resolve_as_of(spark, root, as_of)
    links, owners, profiles = (snapshot(df, day) for df in audience_inputs(spark, root))
    owners = owners.select(F.col("pin").alias("user_pin"), "device_id").where("user_pin <> ''").distinct()
    profiles = profiles.where("user_pin <> ''").select("user_pin", *[first_value(a).alias(a) for a in ATTRIBUTES])
    kept = itr.window_lines(read_log_lines(spark, root), day, LONGEST_LOOKBACK, keep=()).where("user_pin <> ''")

    named = lambda df, name, value: df.select("user_pin", F.lit(name).alias("field"), F.col(value).alias("value"))
    values = reduce(DataFrame.unionByName, [
        named(owners, "devices", "device_id"),
        named(owners.join(links.select("device_id", "bpin").distinct(), "device_id"), "entities", "bpin"),
        profiles.unpivot(["user_pin"], list(ATTRIBUTES), "field", "value"),
    ])
    # Sets leave NULL out, but keep the accounts that have nothing else.
    lists = values.groupBy("user_pin", "field").agg(F.sort_array(F.collect_set("value")).alias("list"))
    interests = tags.merge_weighted_tags(kept).select("user_pin", F.col("dim").alias("field"), F.col("tags").alias("list"))
    gathered = lists.unionByName(interests).groupBy("user_pin").agg(F.map_from_entries(F.collect_list(F.struct("field", "list"))).alias("_lists"))
    empty = F.array().cast("array<string>")
    return gathered.select("user_pin", *[F.coalesce(F.try_element_at("_lists", F.lit(name)), empty).alias(name) for name in MASTER_LISTS])


def logged_out_interests(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Tag weights of each account, and what it gains from logged-out sessions on its devices.

    A logged-out line belongs to the main account (most lines, then smallest id)
    of the latest day, up to its own, on which its device had one. Owners are
    carried forward over one row per device and day, so a busy device is a short
    group. Lines without a device or an earlier owner are left out.
    """
    kept = itr.window_lines(read_log_lines(spark, root), resolve_as_of(spark, root, as_of), LONGEST_LOOKBACK)
    logged_in, logged_out = kept.where("user_pin <> ''"), kept.where("user_pin = '' AND device_id <> ''")
    per_day = logged_in.where("device_id <> ''").groupBy("device_id", "dt", "user_pin").agg(F.count("*").alias("lines"))
    main = per_day.groupBy("device_id", "dt").agg(F.min(F.struct(-F.col("lines"), "user_pin")).getField("user_pin").alias("owner"))
    sums = tags.tag_sums(logged_out, ("device_id", "dt")).drop("tokens")
    days = sums.select("device_id", "dt").distinct().withColumn("owner", F.lit(None).cast("string")).unionByName(main)
    until = Window.partitionBy("device_id").orderBy("dt").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    owned = days.withColumn("user_pin", F.last("owner", ignorenulls=True).over(until)).where("owner IS NULL AND user_pin IS NOT NULL")
    gained = sums.join(owned.drop("owner"), ["device_id", "dt"])
    both = gained.select("user_pin", "dim", "tag", F.lit(0).cast("bigint").alias("own"), F.col("weight").alias("gained")).unionByName(
        tags.tag_sums(logged_in, ("user_pin",)).select("user_pin", "dim", "tag", F.col("weight").alias("own"), F.lit(0).cast("bigint").alias("gained"))
    )
    return both.groupBy("user_pin", "dim", "tag").agg(F.sum("own").alias("own_weight"), F.sum("gained").alias("gained_weight"))


def audience_link_repair(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Accounts for entity links whose device id leads to no account on day D.

    A device id that is itself an account id stands for that account
    (``matched_by`` 'account'). Otherwise the accounts come from the latest day
    up to D that maps the device in any spelling of its letters ('device', with
    that day in ``mapped_on``). Links without either are left out.
    """
    day = resolve_as_of(spark, root, as_of)
    links, owners, profiles = audience_inputs(spark, root)
    owners = owners.where((F.col("dt") <= day) & (F.col("pin") != "")).select("device_id", F.col("pin").alias("user_pin"), "dt")
    accounts = owners.select("user_pin").union(profiles.where((F.col("dt") <= day) & (F.col("user_pin") != "")).select("user_pin"))
    links = snapshot(links, day).where("bpin IS NOT NULL AND device_id <> ''").select("bpin", "device_id").distinct()
    broken = links.join(snapshot(owners, day), "device_id", "left_anti")
    known = accounts.select(F.col("user_pin").alias("device_id")).distinct().withColumn("user_pin", F.col("device_id"))
    marked = broken.join(known, "device_id", "left")
    direct = marked.where("user_pin IS NOT NULL").select(
        "bpin", "device_id", "user_pin", F.lit("account").alias("matched_by"), F.lit(None).cast("string").alias("mapped_on")
    )
    # One row per device and day first, so that the latest day is found on short groups.
    spelt = owners.select(F.lower("device_id").alias("device"), "user_pin", F.col("dt").alias("mapped_on")).distinct()
    latest = spelt.groupBy("device").agg(F.max("mapped_on").alias("mapped_on"))
    found = marked.where("user_pin IS NULL").drop("user_pin").withColumn("device", F.lower("device_id"))
    mapped = found.join(latest, "device").join(spelt, ["device", "mapped_on"])
    return direct.unionByName(mapped.select("bpin", "device_id", "user_pin", F.lit("device").alias("matched_by"), "mapped_on"))
