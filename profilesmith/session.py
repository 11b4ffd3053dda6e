"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Session setting that fixes the processing day for every job of a run.
AS_OF_CONF = "profilesmith.as_of"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their checkpoints, staging tables and published tables under it
    so every executor can reach them. Only a local-mode session without the
    setting gets a fresh private folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="profilesmith-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), *parts])
