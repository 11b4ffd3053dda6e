"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilesmith.session import shared_dir

# A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` below the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name for one run's files, below the shared folder of the session."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so lost executors lose nothing."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def small_batches(batches: Iterator[pa.RecordBatch], text: int, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces with at most ``most_bytes`` of text in column ``text``, or one row."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start = 0
            while start < len(sizes):
                full = int(np.searchsorted(sizes, most_bytes + (sizes[start - 1] if start else 0), "right"))
                end = max(start + 1, full)
                yield batch.slice(start, end - start)
                start = end


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def number_rows(df: DataFrame, *order: str, number: str = "row_number") -> DataFrame:
    """Number all rows from 0 in ascending ``order``, without one task seeing them all.

    Rows are range-partitioned and sorted; each keeps its partition and place,
    and the partitions' row counts (one row each) give the offsets. Rows that
    tie on every ordering column are interchangeable.
    """
    place = F.monotonically_increasing_id()
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place))
    part = F.shiftrightunsigned("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")  # one row per partition of the range exchange
        .withColumn(number, F.col("_offset") + F.col("_place").bitwiseAND((1 << 33) - 1))
        .drop("_part", "_place", "_offset")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, most_per_class: int, longest: int
) -> tuple[list[tuple[str, int]], dict[int, float]]:
    """Texts with their label 0 or 1, and how many labelled documents each of a class stands for.

    At most ``most_per_class`` documents of each class and of up to ``longest``
    characters come to the driver, chosen by a hash of their ids. NULL texts count
    as empty; other labels and NULL ids are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    usable = docs.select("doc_id", text.alias("text")).where(F.length("text") <= longest)
    ids = stored(usable.select("doc_id").join(known, F.col("doc_id") == F.col("_id")).select("_id", "_label"))
    order = [F.xxhash64("_id"), F.col("_id")]
    chosen = [ids.where(F.col("_label") == y).orderBy(*order).limit(most_per_class) for y in (0, 1)]
    # Bounded by the two limits above.
    sample = usable.join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col("doc_id") == F.col("_id")).orderBy("doc_id", "text")
    rows = [(r["text"], r["_label"]) for r in sample.select("text", "_label").collect()]
    total = {r["_label"]: r["count"] for r in ids.groupBy("_label").count().collect()}
    return rows, {y: total.get(y, 0) / max(1, sum(own == y for _, own in rows)) for y in (0, 1)}
