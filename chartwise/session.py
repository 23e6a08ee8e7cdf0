"""Session settings and the shared scratch folder.

All timestamps are instants; the chart models compute local calendar days with
``from_utc_timestamp`` and format keys in UTC, both of which assume the session
time zone is UTC.  ``prepare`` pins it.  It also bounds the
parts of a shuffle, so that a task's memory doesn't grow with the history.

Intermediate tables that cut lineage (so that a lost executor does not force a
recomputation from the raw scan) are written below the checkpoint folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"

# How shuffles are dealt unless the session sets it itself: into many parts, of
# which small ones are joined only up to a size that unpacks to what a task can
# hold.  Sorted chart rows shrink to a fiftieth and less when they are shuffled.
_SHUFFLE_PARTS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the chart models rely on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, value in _SHUFFLE_PARTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext or from ``spark.checkpoint.dir``.  A local
    session without one gets a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder is not visible to
    the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_CONF, None) or spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_CONF} is not set; a cluster run needs a shared checkpoint folder"
        )
    local = tempfile.mkdtemp(prefix="chartwise-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/chartwise/{name}-{uuid.uuid4().hex}"


def new_workspace(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder for the tables one job run writes (created on first write)."""
    return scratch_path(spark, name)
