"""Session settings and the shared working folder.

Jobs never pick a machine-local scratch folder: anything they write to cut
lineage or to stage intermediate tables goes under the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# sizes at runtime and splits skewed partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster reading tens of terabytes: shuffle
# partitions sized to roughly 256 MB each after adaptive coalescing, file
# splits of 256 MB, skewed partitions split at five times the median, and the
# RocksDB state store for streaming state that outgrows executor memory.
CLUSTER_CONF: dict[str, str] = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "storepulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, a folder under the session's warehouse location,
    which a cluster also places on shared storage.  The context's checkpoint
    folder is pointed at it when unset, so ``DataFrame.checkpoint`` writes
    there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_storepulse_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder: worked out once, however often it is read,
    and not again when an executor is lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run."""
    return os.path.join(checkpoint_root(spark), "storepulse", f"{purpose}-{uuid.uuid4().hex}")
