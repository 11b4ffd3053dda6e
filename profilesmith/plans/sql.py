"""Helpers for the reference SQL kept beside each job.

Each job that has a plain SQL statement of its result keeps it as a module
constant written for DuckDB over the input tables registered as views under
their own names. ``$as_of`` and other ``$name`` placeholders are filled in by
:func:`render`. The tests run these statements and compare with the Spark job.
"""

from __future__ import annotations

from string import Template

from profilesmith.config import ATTRIBUTES


def render(sql: str, **params: object) -> str:
    return Template(sql).substitute({k: str(v) for k, v in params.items()})


def paths_sql(days: str = "'$as_of'", attrs: tuple[str, ...] = ATTRIBUTES) -> str:
    """SELECT of the join paths with ids and first attribute values for the given day list."""
    firsts = ",\n       ".join(f"p.{a}['value'][1] AS {a}" for a in attrs)
    sep = ",\n       " if attrs else ""
    return (
        "SELECT e.dt, e.bpin, e.device_id, d.pin AS user_pin"
        f"{sep}{firsts}\n"
        "FROM entity_device e\n"
        "JOIN device_user d ON e.device_id = d.device_id AND d.dt = e.dt\n"
        "JOIN user_profile p ON d.pin = p.user_pin AND p.dt = e.dt\n"
        f"WHERE e.dt IN ({days})"
    )


# Token of a tag list: tag without colons, ASCII-digit weight, optional trailing colons.
TOKEN_RE = r"^([^:]*):([0-9]+):*\z"


def kept_lines_sql(where: str = "TRUE") -> str:
    """SELECT of kept nine-field lines with named fields (DuckDB lists start at 1)."""
    names = ("device_id", "user_pin", "brand_id", "cid1", "cid2", "cid3", "blc", "product", "search_word")
    fields = ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(names))
    return (
        f"SELECT dt, file_name, landed_at, {fields} FROM ("
        "SELECT dt, file_name, landed_at, "
        "string_split(regexp_replace(line, '\\t+\\z', ''), chr(9)) AS f "
        f"FROM interest_lines WHERE {where}) WHERE len(f) = 9"
    )


def tokens_sql(kept: str = "kept", keys: str = "dt, user_pin") -> str:
    """SELECT of every comma piece of the seven tag fields of ``kept``: keys, dim, token."""
    dims = ("brand_id", "cid1", "cid2", "cid3", "blc", "product", "search_word")
    parts = "\nUNION ALL\n".join(
        f"SELECT {keys}, '{d}' AS dim, unnest(string_split({d}, ',')) AS token FROM {kept}"
        for d in dims
    )
    return parts


def valid_tokens_sql(kept: str = "kept", keys: str = "dt, user_pin") -> str:
    """SELECT of valid tokens of ``kept``: keys, dim, tag, weight."""
    return (
        f"SELECT {keys}, dim, regexp_extract(token, '{TOKEN_RE}', 1) AS tag, "
        f"CAST(regexp_extract(token, '{TOKEN_RE}', 2) AS BIGINT) AS weight "
        f"FROM ({tokens_sql(kept, keys)}) WHERE regexp_matches(token, '{TOKEN_RE}')"
    )
