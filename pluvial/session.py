"""Session helpers: the shared working folder and fresh output locations.

Jobs that write tables or cut lineage use the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster is shared storage every
executor can reach. Only a local-mode session without that setting gets a
private temporary folder, so tests and laptops still work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkDirUnavailable(RuntimeError):
    """Raised when a cluster session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session with neither gets a new temporary folder, which is
    then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise WorkDirUnavailable(
            "set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="pluvial-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one job output."""
    return f"{checkpoint_root(spark)}/pluvial/{name}-{uuid.uuid4().hex[:12]}"
