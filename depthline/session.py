"""Spark session setup, library configuration and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

HOT_GROUP_ROWS = "spark.depthline.hotGroupRows"
LARGEST_GROUP_ROWS = "spark.depthline.largestGroupRows"
BROADCAST_BYTES = "spark.depthline.broadcastBytes"
TABLE_FOLDERS = "spark.depthline.tableFolders"
RETENTION_SECONDS = "spark.depthline.retentionSeconds"

_DEFAULTS = {
    HOT_GROUP_ROWS: 100_000,
    LARGEST_GROUP_ROWS: 2_000_000,
    BROADCAST_BYTES: 64 * 1024 * 1024,
    TABLE_FOLDERS: 16,
    RETENTION_SECONDS: 3600,
}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch reuses the same generated classes, which exceed Spark's default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Without this, a small cached batch keeps all its shuffle partitions and writes one file per partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session tuned for the library's jobs. Any other session gives the same results."""
    builder = SparkSession.builder.appName("depthline").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the value of a `spark.depthline.*` setting, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may fall back on a temporary folder: on a cluster, files on one machine
    would be lost with that machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="depthline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
