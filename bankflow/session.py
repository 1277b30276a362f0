"""The session's shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


class MissingSharedFolder(RuntimeError):
    """No shared folder is configured for written tables and stream state."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by spark.checkpoint.dir.

    Snapshot tables, published results and stream checkpoints live below it,
    so every executor (and a restarted job) sees the same files. The folder
    must be on shared storage; it is never a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and sc.master.startswith("local"):
        # A single-machine session (development, tests): every task runs on
        # this host, so a fresh scratch folder is shared by construction.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bankflow-"))
    if sc.getCheckpointDir():
        # Spark adds a new sub-folder per session to the folder it was given.
        return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    raise MissingSharedFolder(
        "set spark.checkpoint.dir to a folder on shared storage "
        "(or call sparkContext.setCheckpointDir)"
    )
