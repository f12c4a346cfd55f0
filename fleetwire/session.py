"""Session settings and the shared work folder.

Jobs that write tables or checkpoints put them under the folder named by the
session setting ``spark.checkpoint.dir``, which on a cluster must be shared
storage that every executor and the driver can reach. Only a local session
may fall back to a fresh temporary folder when that setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
#: Folder under which streaming jobs keep what they need to go on after a stop.
STATE_DIR_KEY = "spark.fleetwire.state.dir"
#: Session settings for streams with more state than fits the executors' memory.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its file system, so that it names one place everywhere.

    Without a scheme Spark means the cluster's default file system, and Python the local disk.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared root for job outputs and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return qualified(spark, root)
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="fleetwire-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return qualified(spark, root)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job``."""
    path = f"{work_root(spark)}/fleetwire/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def resumable_dir(spark: SparkSession, job: str) -> str:
    """The folder in which ``job`` finds its checkpoint again when it is started anew.

    That is one folder per job under ``spark.fleetwire.state.dir``. Without this setting
    every run is a first run and gets a fresh folder.
    """
    state = spark.conf.get(STATE_DIR_KEY, None)
    return f"{qualified(spark, state)}/{job}" if state else new_run_dir(spark, job)
