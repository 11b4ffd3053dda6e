"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a table; ``run`` writes it
as parquet in the session's shared folder and the next stage reads that. All
stages but the last return the columns of ``documents``; the last one has
written its files itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profilesmith.llm.common import run_folder, table
from profilesmith.llm.decontamination import drop_contaminated
from profilesmith.llm.jobs import END_OF_DOCUMENT, tokenizer_file, toxicity_model
from profilesmith.llm.simhash_dedup import drop_near_duplicates
from profilesmith.llm.source_mixing import mixed_documents
from profilesmith.llm.token_files import read_token_files, write_token_files
from profilesmith.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it learns from the labelled ones."""
    return drop_toxic(docs, toxicity_model(docs, table(spark, root, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def without_tests(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no passage of the benchmark."""
    return drop_contaminated(docs, table(spark, root, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the mix of sources, those taken twice as two rows."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document with its place in the training stream."""
    path = run_folder(spark, "token-files")
    write_token_files(docs, path, tokenizer_file(), END_OF_DOCUMENT)
    return read_token_files(spark, path)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_tests),
    ("source mix", mixed),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of the folder ``root``."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        path = run_folder(spark, "corpus")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, root)
