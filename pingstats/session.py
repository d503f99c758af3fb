"""Shared working folders for jobs that write intermediate or result tables.

Jobs never use a machine-local temporary folder: they write under the shared folder
the cluster names in ``spark.checkpoint.dir``, which every executor and the Spark
driver can reach, and which ``DataFrame.checkpoint`` also uses.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if the session names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared folder, unique to this call."""
    return posixpath.join(shared_dir(spark), "pingstats", f"{label}-{uuid.uuid4().hex}")
