"""Token ids of documents as parquet files that allow selective reads."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profilesmith.llm.common import small_batches
from profilesmith.llm.tokens import encoder

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, token_ids array<int>"


def encode_in_order(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Token ids of every document, in ascending ``doc_id`` order over the partitions.

    Each whole text (NULL counts as empty) is encoded without added special
    tokens and closed with ``end_id``. ``part`` numbers the partition and
    ``part_start`` counts the ids before the document in it. Repeated ids stay
    separate documents, ordered by their text; a NULL id sorts first.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, part, start = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, 1):
            ids = [words.ids(t or "") + end for t in batch.column(1).to_pylist()]
            counts = np.fromiter((len(x) // 4 for x in ids), "i8", len(ids))
            ends = np.cumsum(counts)
            flat = np.frombuffer(b"".join(ids), "<i4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(ids), part, "i4")),
                    pa.array(start + ends - counts),
                    pa.array(counts),
                    pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype("i4"), flat),
                ],
                ["doc_id", "part", "part_start", "n_tokens", "token_ids"],
            )
            start += int(ends[-1])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return ordered.mapInArrow(encode, FILE_SCHEMA)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, row_group_mb: int = 32, page_kb: int = 256
) -> None:
    """Write the token ids of ``docs`` to the new folder ``path``.

    Ids are dictionary-encoded; document ids, starts and lengths are
    delta-encoded, so their columns take little room. Row groups hold
    ``row_group_mb`` and pages ``page_kb``; the page index lets a reader fetch
    the documents of an id range, or the metadata alone.
    """
    writer = encode_in_order(docs, tokenizer_path, end_id).write
    for column in ("doc_id", "part_start", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    (
        writer.option("parquet.writer.version", "v2")
        .option("parquet.block.size", row_group_mb << 20)
        .option("parquet.page.size", page_kb << 10)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder with ``start``, the number of ids before each.

    Columns: ``doc_id, start, n_tokens, token_ids``; columns not selected are
    not read.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = files.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_offset"))
    return files.join(F.broadcast(offsets), "part").select(  # one row per written partition
        "doc_id", (F.col("_offset") + F.col("part_start")).alias("start"), "n_tokens", "token_ids"
    )


def id_checksums(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: CRC-32 of the ids as unsigned 32-bit little-endian."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            offsets = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False).tobytes())
            crcs = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return files.select("doc_id", "start", "n_tokens", "token_ids").mapInArrow(
        checksum, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
