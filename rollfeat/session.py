"""Session helpers: building a local session and locating the shared work folder.

Jobs that write intermediate or final tables put them under the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that folder is shared storage; a job never falls back to
a machine-local temporary folder there. Only a local-mode session with no such setting gets a
fresh temporary folder, which is then registered as its checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "rollfeat",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a local-mode session gets
    a new temporary folder (registered as its checkpoint directory); any other session fails,
    because a machine-local folder is not visible to the other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="rollfeat-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh, not yet existing path under the work root for one run of one job."""
    return f"{work_root(spark)}/{job_name}/{uuid.uuid4().hex}"
