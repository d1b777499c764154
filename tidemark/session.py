"""Where jobs read their tables and write their outputs.

Jobs take the folder holding the input tables as an argument.  Outputs that
must outlive a task (staged Parquet, quarantines, run logs, streaming
checkpoints, cut lineage) go under the session's checkpoint folder, which on a
cluster is a shared file system named by ``spark.checkpoint.dir``.  Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-checkpoints-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/tidemark/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The table written once under the checkpoint root and read back, which cuts its lineage."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def app_id(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId
