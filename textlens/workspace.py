"""Where jobs put the files they write: the cluster's shared checkpoint folder.

Jobs that write intermediate tables, saved models or streaming checkpoints
place them under the folder the session names in ``spark.checkpoint.dir``.
Only when no such folder is configured and Spark runs in local mode do we
create one, so that single-machine runs and tests work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local runs if missing)."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder "
            "that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="textlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/textlens/{purpose}-{uuid.uuid4().hex}"
