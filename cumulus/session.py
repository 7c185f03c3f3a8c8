"""Session setup and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Small tables partitioned by day have many files to write, so their rows stay spread over tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Single-machine runs list partition folders faster on the driver than with a
# listing job; clusters keep Spark's parallel listing.
LOCAL_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(master: str | None = None, app_name: str = "cumulus",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset so the launcher decides; the shuffle
    partition count should then be sized to the data (AQE coalesces small
    partitions at run time, so erring high is cheap).
    """
    builder = SparkSession.builder.appName(app_name)
    settings = dict(DEFAULT_CONF)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            settings.update(LOCAL_CONF)
    for key, value in {**settings, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate or output tables put them here, so that
    every executor (and a restarted driver) sees the same files.  The setting
    is required: a machine-local temporary folder would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/cumulus-runs/{job}-{uuid.uuid4().hex[:12]}"
