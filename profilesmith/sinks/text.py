"""Plain-text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_text(df: DataFrame, path: str, sep: str = "\t") -> DataFrame:
    """Write each row as one line of its fields joined by ``sep``, replacing ``path``.

    A NULL field is written as an empty string so every line keeps the same
    number of fields. Nothing is quoted or escaped. Returns the lines read back.
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path).withColumnRenamed("value", "line")
