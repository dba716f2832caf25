"""Session settings and shared scratch locations.

The jobs expect the session time zone to be UTC: timestamps are stored as UTC
instants and exported as ISO 8601 text in UTC. ``configure`` applies that and
the few other settings the jobs rely on, without touching settings a cluster
operator has already chosen for scale (shuffle partitions, file sizes).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the results depend on. They are applied to every session handed to a job.
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    # Exported JSON may repeat a key; keep the last value as a JSON reader would.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that only help performance; applied when the session has none of its own.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need and return the session."""
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only when neither is set, as in a local test session,
    a fresh local folder is created and registered as the checkpoint directory.
    On a cluster each machine would have its own, so there a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="bedside-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/bedside/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(root, name))
