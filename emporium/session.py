"""Session helpers: where stored tables and streaming state live.

Stored marts, streaming checkpoints and merge state go under the shared folder the cluster
names in ``spark.checkpoint.dir``. When that setting is absent on a local session (tests,
notebooks) a fresh temporary folder is taken; on a cluster an absent setting is an error,
since a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for stored state, setting one only on a local session."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="emporium-")
    spark.conf.set(CHECKPOINT_CONF, local)
    sc.setCheckpointDir(local)
    return local


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``state_path(spark, "stream", "orders")``."""
    return "/".join([shared_dir(spark), "emporium", *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return state_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def warehouse_database(spark: SparkSession, database: str = "emporium") -> str:
    """Create (once) a database whose tables are stored under the shared folder."""
    location = state_path(spark, "warehouse", f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return database


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder; returns that folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder
