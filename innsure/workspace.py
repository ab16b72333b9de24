"""Where jobs keep the tables, exports and stream progress they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session). Only a local-mode session without that setting gets
a fresh temporary folder, registered as its checkpoint folder; on a cluster the
setting is required, since a machine-local folder is not visible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's job outputs."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_SETTING, None) or spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="innsure-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path for one run of a job (not created yet)."""
    return f"{shared_root(spark)}/innsure/{label}-{uuid.uuid4().hex[:12]}"
