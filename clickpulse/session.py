"""Session construction and the shared work folder.

Jobs that write tables, checkpoints or topics put them below the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Each call takes a fresh sub-folder, so concurrent runs never
touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "clickpulse", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    UTC session time, adaptive execution (partition coalescing and skew-join
    splitting) and Arrow transfer are switched on; the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state lives in RocksDB: memory stays bounded however many
        # windows or keys are open, and the state store reader still works.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and work files."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "clickpulse needs a shared folder for checkpoints and written tables: "
            "set spark.checkpoint.dir (or call SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/clickpulse/{name}-{uuid.uuid4().hex}"


def store_dir(spark: SparkSession) -> str:
    """The folder of stored tables for jobs that are given none; the same for all jobs of a session."""
    return f"{checkpoint_root(spark)}/clickpulse/store"
