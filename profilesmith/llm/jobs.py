"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilesmith.llm.common import run_folder, table
from profilesmith.llm.decontamination import contaminated
from profilesmith.llm.exact_dedup import mark_duplicates
from profilesmith.llm.license_scan import page_files, scan_licenses
from profilesmith.llm.ngram_scores import backoff_scores
from profilesmith.llm.quality import score_quality
from profilesmith.llm.quality import train as train_quality
from profilesmith.llm.sharding import assign_shards
from profilesmith.llm.simhash_dedup import near_duplicates
from profilesmith.llm.source_mixing import mix_sources
from profilesmith.llm.token_counts import prefix_table, within_budget
from profilesmith.llm.token_files import id_checksums, read_token_files, write_token_files
from profilesmith.llm.toxicity import ToxicityModel, score_documents, train

END_OF_DOCUMENT = 2
SHARDS = 24
CONTEXT_TOKENS = 512


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents and check the files by reading them back."""
    path = run_folder(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_file(), END_OF_DOCUMENT)
    return id_checksums(read_token_files(spark, path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into equally long training shards."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which copy of each document's text stays."""
    return mark_duplicates(table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact token counts of all documents and which of them pass the context length, from stored prefix counts."""
    path = run_folder(spark, "prefix-counts")
    prefix_table(table(spark, root, "documents"), tokenizer_file()).write.option("compression", "zstd").parquet(path)
    return within_budget(spark.read.parquet(path), CONTEXT_TOKENS)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that differ in few words."""
    return near_duplicates(table(spark, root, "documents"), shingle=3, distance=3)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a training mix takes each document, by source weights 3, 1, 2 in turn."""
    return mix_sources(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def leaked_tests(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: one in five, by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn toxicity from the labels that are not held out."""
    return train(docs, labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of all documents, learnt from the labelled ones."""
    docs = table(spark, root, "documents")
    scores = score_documents(docs, toxicity_model(docs, table(spark, root, "labels")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence that holds for each web page."""
    return scan_licenses(page_files(table(spark, root, "pages"))).select("path", "page_id", "license", "similarity", "stated_in")


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """How well the other documents predict each document."""
    return backoff_scores(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of all documents, learnt from two thirds of the labelled ones."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    kept_back = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(docs, train_quality(docs, labels.where(~kept_back)))
    return scores.select(
        "doc_id", F.coalesce(kept_back, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
