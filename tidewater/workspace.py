"""Where jobs keep what they write: outputs, checkpoints, staged tables.

Everything lands under the shared folder the cluster names in
``spark.checkpoint.dir``, so that a lost executor or a restarted driver finds
it again. Only when that setting is absent (a laptop or a test run) does the
session get a checkpoint folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only if unset."""
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        local = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(local)
        root = local
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tidewater/{job}-{uuid.uuid4().hex[:12]}"
