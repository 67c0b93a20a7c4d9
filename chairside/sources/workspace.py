"""Where jobs write: a folder shared by the whole cluster.

Jobs that publish tables write below the folder named by ``spark.checkpoint.dir``,
the same place Spark keeps reliable checkpoints, so that every executor and the
driver see the same files. Each run gets its own fresh sub-folder; nothing is ever
written in place.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the context's checkpoint dir.

    When neither is set and Spark runs in local mode (tests, a laptop), a fresh
    folder is created and registered as the checkpoint directory. On a cluster the
    setting is required, since a machine-local folder would not be visible to the
    executors.
    """
    value = spark.conf.get(_CONF, None)
    if value:
        return value.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chairside-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder that all executors share, and read from there.

    Later steps then neither compute it again nor depend on executors that are lost.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
