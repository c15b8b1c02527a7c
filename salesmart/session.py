"""Session helpers: shared scratch folders and fresh run folders.

Work that must survive the loss of an executor is written below the folder
that the cluster names in ``spark.checkpoint.dir``.  The library only sets a
folder of its own when none is configured and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/salesmart-runs/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A catalog-safe unique identifier, used for per-run schemas."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def materialize(df):
    """Checkpoint ``df`` to the reliable checkpoint folder and return the materialised frame.

    Used where a result is read more than once, or where its partitioning
    must not change if a task is recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
