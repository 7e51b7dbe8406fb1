"""Session settings and shared working folders.

Jobs that write intermediate tables (landing files, archives, stream
checkpoints) put them under the cluster's shared checkpoint folder, read
from ``spark.checkpoint.dir``; each run takes a fresh sub-folder, so runs
never clear or reuse each other's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# A file stream hands Spark every new file as a path of its own, and each path would get a listing task.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

RECOMMENDED_CONF = {
    LISTING_TASKS: "100",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "weatherlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, from the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for job output")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/weatherlens/{job}-{uuid.uuid4().hex[:12]}"
