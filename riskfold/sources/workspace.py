"""Where jobs write their layers.

Jobs that persist layers write under a shared folder: the one the cluster names
in ``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; a local session without it gets a fresh temporary folder, which is
then also set as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only when unset and local."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder on shared storage"
        )
    local = tempfile.mkdtemp(prefix="riskfold-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return os.path.join(shared_root(spark), "riskfold", f"{name}-{uuid.uuid4().hex[:12]}")
