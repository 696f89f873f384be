"""Tables that are replaced whole while others read them.

A new version is written to a folder of its own, beside the table. It counts from
the moment it is complete, which Spark marks with a file that it writes last. Until
then, and after a run that stopped halfway, readers find the version before. Old
versions stay; clear them when no reader needs them any more. One writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def numbered_folders(spark: SparkSession, path: str, prefix: str, complete: bool = True) -> list[int]:
    """The numbers of the folders `<path>/<prefix>=<number>` in order, by default only those written to their end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [status.getPath() for status in files.listStatus(folder) if status.getPath().getName().startswith(f"{prefix}=")]
    return sorted(int(p.getName().split("=", 1)[1]) for p in found if not complete or files.exists(hadoop.Path(p, "_SUCCESS")))


def _versions_path(path: str) -> str:
    return f"{path.rstrip('/')}-versions"


def current_path(spark: SparkSession, path: str) -> str:
    """Where the table's rows are now: its newest complete version, or `path` itself as long as there is none."""
    numbers = numbered_folders(spark, _versions_path(path), "version")
    return f"{_versions_path(path)}/version={numbers[-1]}" if numbers else path


def publish(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Writes the rows as the table's next version and returns its folder; they may be read from the current one."""
    taken = numbered_folders(frame.sparkSession, _versions_path(path), "version", complete=False)
    target = f"{_versions_path(path)}/version={taken[-1] + 1 if taken else 1}"
    writer = frame.write.partitionBy(*partition_by) if partition_by else frame.write
    writer.parquet(target)
    return target
