"""Comparison of Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("entity_device", "device_user", "user_profile", "interest_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(v):
    """A hashable, engine-neutral form of one value."""
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(x) for x in row) for row in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(canon(x) for x in row) for row in con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"spark-only {sum((left - right).values())}: {only_l}\nsql-only {sum((right - left).values())}: {only_r}"
