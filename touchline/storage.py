"""Where jobs keep what they write.

On a cluster the session names a shared folder in ``spark.checkpoint.dir``;
jobs put their tables, stream checkpoints and exports below it, one fresh
folder per run, and cut long lineages with ``DataFrame.checkpoint()`` into
it.  Only a local session (``local`` master, as in tests and single-machine
runs) without the setting gets a folder of its own, recorded in the session
so later calls agree.  A cluster session without the setting is an error:
a folder on one machine is not visible to the executors of another.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for written tables and checkpoints."""
    root = spark.conf.get(_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="touchline-")
        spark.conf.set(_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/touchline/{name}-{uuid.uuid4().hex[:12]}"
