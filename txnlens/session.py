"""Session helpers: the shared scratch folder used for checkpoints, sinks and stream state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must name a shared file system (HDFS, S3, ABFS, ...) so that any
    executor can read what another wrote, and lost executors do not lose checkpoints. Only a
    local-mode session with the setting unset gets a fresh private folder of its own.
    """
    value = _configured_checkpoint_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; set it to a shared folder (for example an HDFS or "
            "object-store path) before running jobs that checkpoint or write scratch tables"
        )
    path = tempfile.mkdtemp(prefix="txnlens-")
    spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder, unique to this call."""
    root = shared_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a parquet table below the shared folder and return a plan that reads it.

    A written table cuts the lineage like a reliable checkpoint and survives executor loss, and
    columnar parquet is much cheaper to write and read than serialised checkpoint blocks. Column
    values written in one task (ids, partition numbers) are kept as they were computed.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"lineage-{name}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with the os module."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)
