"""Where jobs keep checkpoints and intermediate files.

Checkpoints and scratch folders live under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only a session
running on a local master, where all tasks share one machine, may fall back
to a fresh temporary folder when that setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting it from the configuration."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach before running this job"
            )
        configured = tempfile.mkdtemp(prefix="skein-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the checkpoint folder.

    Nothing here deletes scratch folders; they follow whatever retention the
    cluster applies to its checkpoint folder.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/skein-{name}-{uuid.uuid4().hex[:12]}"
