"""Scratch folders for checkpoints, sinks and state tables.

Every folder lives under the shared folder the cluster names in
``spark.checkpoint.dir``, never on a machine-local path, so that a job's
state survives the loss of any executor or of the driver host.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise WorkspaceError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running stateful jobs")
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def new_scratch(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tallykit/{name}-{uuid.uuid4().hex[:12]}"
