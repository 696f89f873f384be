"""Shared scratch space for jobs that need an intermediate result more than once.

Everything lives under the session's checkpoint folder (`spark.checkpoint.dir`),
which every executor of a cluster can read, so a lost executor costs a re-read
and nothing else. Only a session that runs inside one machine may go without the
setting; it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises on a cluster that has none."""
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        context.setCheckpointDir(configured)
    elif context.master.startswith("local") and not context.master.startswith("local-cluster"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return context._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path under the checkpoint folder that nothing else uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write the rows once as Parquet under the checkpoint folder and read them back.

    The result has no lineage: it is computed once however often it is used.
    """
    path = scratch_path(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
