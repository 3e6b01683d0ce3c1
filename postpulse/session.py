"""Spark session and working-folder helpers.

Streaming checkpoints, staging tables and sink folders live under the folder
the cluster names in ``spark.checkpoint.dir``. It is read from the session; a
local session without one gets a fresh temporary folder, while a cluster
session without one is an error, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Working folders of local sessions that name none, by application id.
_local_folders: dict[str, str] = {}


def build_session(app_name: str = "postpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on.

    Session time zone UTC (message minutes and days are UTC), adaptive query
    execution with partition coalescing and skew-join splitting, streaming
    state in RocksDB (the deduplication and complete-mode states grow with
    the data and must not live on the JVM heap), and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job-owned tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session may fall
    back to a fresh temporary folder, the same one for the whole application.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints")
        app = spark.sparkContext.applicationId
        if app not in _local_folders:
            _local_folders[app] = tempfile.mkdtemp(prefix="postpulse-")
        base = _local_folders[app]
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base.rstrip("/") + "/rdd")
    return base.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under :func:`work_dir` for one job run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
