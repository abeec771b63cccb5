"""Spark session settings the library is tuned for, and the checkpoint folder.

Settings that matter at scale:

* zone-less times are formatted and truncated without a time zone, but the
  session zone is pinned to UTC anyway so no conversion can move a time that
  falls in a daylight-saving gap;
* adaptive execution re-plans joins from measured sizes (small sides become
  broadcasts only when their measured size is under the threshold), coalesces
  tiny shuffle partitions and splits skewed join partitions;
* joins whose keys all start with the session id may share one hash
  partitioning by that id instead of re-shuffling for every key combination;
* runtime bloom filters built from the sessions in scope prune the large
  point, link and reading scans before they are shuffled (the creation side,
  a month of sessions, may be larger than Spark's 10 MB default).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256MB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "spclens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    It is the cluster's `spark.checkpoint.dir`. When that is unset, a session
    running in local mode (one machine, no cluster) gets a fresh temporary
    folder, which is registered as the checkpoint folder, so that
    `DataFrame.checkpoint` works too. On a cluster the setting is required:
    machines could not read what others wrote to their own disks.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="spclens-checkpoints-")
        spark.sparkContext.setCheckpointDir(configured)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The file system that Spark uses for `path`, and the path in its form."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = file_system(spark, path)
    return files.exists(place)


def materialize(df):
    """Run `df` once into a reliable checkpoint and return the checkpointed frame.

    For results that several later branches read: without it each branch
    recomputes the whole plan. The checkpoint lives in the shared checkpoint
    folder, so it also survives a lost executor and cuts long lineages.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
