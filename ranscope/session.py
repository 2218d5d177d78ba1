"""Spark session settings and the shared working folder of stateful jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins at runtime (broadcast
# when a side turns out small, split skewed partitions of a hot controller),
# and coalesces the shuffle partitions of small stages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows of the dump inbox hold whole files: keep Arrow batches of the
    # file readers to a few files each.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    # The streaming intake keeps one entry per distinct leaf file; RocksDB
    # holds that state on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


# Names the shared folder in sessions that were started without spark.checkpoint.dir.
SHARED_DIR = "spark.ranscope.sharedDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "ranscope",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` is only applied when the session does not already name
    one in ``spark.checkpoint.dir``; on a cluster that setting points to the
    shared folder where stateful jobs write their table versions.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        # A running session doesn't take spark.checkpoint.dir itself any more.
        spark.conf.set(SHARED_DIR, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stateful jobs write new table versions below it; they never write to a
    machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(SHARED_DIR, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set: stateful jobs need a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    return f"{shared_dir(spark)}/ranscope/{job}/{uuid.uuid4().hex}"
