"""The raw interest log: one tab-separated line per row, grouped in day folders.

Two physical forms are supported:

* a line table with ``dt, file_name, line`` (and ``landed_at``), and
* headerless text files under ``root/yyyy-MM-dd/``, one folder per day.

Both are turned into the same columns, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesmith.config import LINE_FIELDS
from profilesmith.functions.dates import day_range
from profilesmith.functions.lines import line_fields
from profilesmith.sources.tables import read_input

LOG_TABLE = "interest_lines"
FIELD_COUNT = len(LINE_FIELDS)


def read_log_lines(spark: SparkSession, root: str, table: str = LOG_TABLE) -> DataFrame:
    """The line table ``dt, file_name, line, landed_at``."""
    return read_input(spark, root, table)


def read_log_text(
    spark: SparkSession, root: str, first: str, last: str, missing: str = "error"
) -> DataFrame:
    """Text lines of the day folders ``root/first`` .. ``root/last``.

    Returns ``dt, file_name, line``. Only the named folders are listed, which
    is how a folder layout without ``dt=`` is pruned. Lines end at ``\n``,
    ``\r\n`` or ``\r``, as in Hadoop text input. ``missing="error"``
    fails on an absent day; ``missing="skip"`` reads the days that exist.
    """
    if missing not in ("error", "skip"):
        raise ValueError("missing must be 'error' or 'skip'")
    days = day_range(first, last)
    base = root.rstrip("/")
    if missing == "error":
        paths = [f"{base}/{d}" for d in days]
    else:
        # A brace glob matches the day folders that exist and ignores the others.
        paths = [f"{base}/{{{','.join(days)}}}"]
    text = spark.read.text(paths)
    path = F.col("_metadata.file_path")
    return text.select(
        F.regexp_extract(path, r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1).alias("dt"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("file_name"),
        F.col("value").alias("line"),
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line) and ``field_count`` to every row."""
    return lines.withColumn("fields", line_fields("line")).withColumn(
        "field_count", F.size("fields")
    )


def kept_lines(lines: DataFrame, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Lines with exactly nine fields, as named string columns.

    ``keep`` names the row columns carried along (``dt``, ``file_name``,
    ``landed_at``). Fields stay exactly as in the text: no trimming, and an
    empty field is ``''``, never NULL.
    """
    fields = line_fields("line")
    parsed = lines.select(*keep, "line").select(*keep, fields.alias("_f"))
    return parsed.where(F.size("_f") == FIELD_COUNT).select(
        *keep, *[F.get("_f", i).alias(name) for i, name in enumerate(LINE_FIELDS)]
    )
