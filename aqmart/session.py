"""Session settings every job relies on.

Days and years of readings are calendar facts in UTC (or in a station's own
zone, converted explicitly), so the session zone is pinned to UTC before any
date expression is built. Adaptive execution stays on so that join strategies,
partition counts and skewed partitions are re-planned from runtime sizes.

A reading takes about ten bytes in a Parquet file and several hundred in memory, so
tasks get smaller shares of the files and shuffles than Spark gives them by default.
Spark merges small partitions of a shuffle but never splits large ones, so shuffles begin
with many: otherwise the memory of a task would grow with the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the engine's semantics depend on."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Jobs write their tables and streaming checkpoints below it, so that every
    executor (and a restarted driver) sees them. It must be set by the
    deployment; the engine never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/aqmart/{label}-{uuid.uuid4().hex[:12]}"
