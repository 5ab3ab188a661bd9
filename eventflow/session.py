"""Session settings the operators rely on, and the shared folder for durable files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC rendering and window alignment, adaptive execution
# (runtime coalescing, skew-join splitting, broadcast switch on measured sizes) and
# the RocksDB state store, which the stateful stream processors require.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators depend on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            try:
                spark.conf.set(key, value)
            except Exception:  # static settings can only be fixed at start-up
                pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    The library never falls back to a machine-local folder: a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
