"""Session settings the jobs rely on, and the shared folder for job output.

The jobs never hard-code a path. Tables that a job writes for itself (stream
checkpoints, incremental state, published outputs of a run without an explicit
output root) go below the checkpoint folder that the cluster names in
``spark.checkpoint.dir``; that folder is shared storage on a cluster, so a lost
executor or a restarted job finds the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that keep the plans robust at scale: adaptive execution re-plans
# joins from measured shuffle sizes (it turns a sort-merge join into a
# broadcast join only when the side it measured is small), coalesces small
# shuffle partitions and splits skewed partitions of a join.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Settings for runs over tens of terabytes, on top of the adaptive ones.
# Many initial shuffle partitions let adaptive execution coalesce towards the
# advisory size instead of spilling oversized partitions; scans split files
# into 256 MB tasks; a partition is skewed at five times the median and
# above 256 MB, and is then split into advisory-size pieces; streaming state
# lives in RocksDB, off the JVM heap.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Most of the stored bytes are ids of random hex digits. Zstandard halves them;
# Spark's default codec leaves them as they are.
PARQUET_OPTIONS = {"compression": "zstd"}


def tune_session(spark: SparkSession, large_scale: bool = False) -> None:
    """Turn on adaptive execution and skew-join splitting; optionally the large-run settings."""
    settings = dict(ADAPTIVE_SETTINGS)
    if large_scale:
        settings.update(LARGE_SCALE_SETTINGS)
    for key, value in settings.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Folder for tables a job writes for itself.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Only a local session without one gets a
    fresh temporary folder; a cluster session without one is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a shared folder: orderlake writes job "
        "state and outputs below it"
    )


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
