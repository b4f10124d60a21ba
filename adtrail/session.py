"""Session settings and shared folders.

Jobs that cut lineage or write intermediate tables put them under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``.  It is read from the session.  Only a local-mode
session without one gets a fresh folder of its own; on a cluster the setting is required,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution re-plans joins and splits
# skewed shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint every round; files of rounds no longer referenced are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

OUTPUT_DIR_KEY = "spark.adtrail.outputDir"


def build_session(app_name: str = "adtrail", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtrail-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables when no path is given: ``spark.adtrail.outputDir``,
    else a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/adtrail-output"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's output called ``name``."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"
