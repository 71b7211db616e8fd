"""Session helpers: where jobs keep their shared working files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a fresh local folder is made and registered
    only for a local-mode session, where the driver and every executor share
    one machine; on a cluster a machine-local folder would not survive the loss
    of that machine, so an unset folder is an error there.
    """
    sc = spark.sparkContext
    registered = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or registered
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set: name a folder on shared storage that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="brewlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not registered:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_root(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint root for one job invocation."""
    return f"{checkpoint_root(spark)}/brewlake/{name}/{uuid.uuid4().hex}"
