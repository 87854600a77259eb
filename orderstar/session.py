"""Session-level settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, which jobs use to cut lineage.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that folder
    is used as is. Only a local session without one gets a fresh temporary
    folder, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="orderstar-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def warehouse_root(spark: SparkSession) -> str:
    """Folder under the session's warehouse where the job stores its tables."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/orderstar"
