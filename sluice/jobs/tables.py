"""Access to the Parquet tables a job reads, and to a scratch folder for its outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.paths import FileSystem


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table `name` stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which a cluster must share.

    Only a session that runs in one local process gets a temporary folder
    where none is set.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.split("[")[0] == "local":
            raise RuntimeError("set a checkpoint folder (spark.checkpoint.dir) on shared storage for job outputs")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir()


def scratch(spark: SparkSession, label: str) -> str:
    """A new folder under the session's checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    FileSystem(spark, path).mkdirs(path)
    return path
