"""Incremental load: append staged rows whose (id, date_time) the target lacks,
after constraint checks. Insert-only and safe to rerun by one writer at a time:
a second run finds every key present and writes nothing.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meteoflow import schemas as S
from meteoflow.operators import quality as Q
from meteoflow.operators.load import new_records, split_new_rows
from meteoflow.sources import stores
from meteoflow.sources.versions import current_path

log = logging.getLogger(__name__)


def load_new_observations(staged: DataFrame, target: DataFrame) -> DataFrame:
    """The rows a load appends (id as INT, curated order)."""
    accepted, _ = split_new_rows(new_records(staged, stores.target_keys(target)))
    return accepted


def add_rejects(rejected: DataFrame, path: str) -> None:
    """Adds the rejected rows that no earlier run has recorded at `path`, so a rerun adds none."""
    spark = rejected.sparkSession
    if stores.path_exists(spark, path):
        rejected = rejected.exceptAll(spark.read.schema(rejected.schema).parquet(path))
    rejected.write.mode("append").parquet(path)


def keys_in_period(target_keys: DataFrame, staged: DataFrame) -> DataFrame:
    """The target's keys between the first and the last time of the staged rows; the scan can skip all others."""
    first, last = staged.agg(F.min("date_time").cast("string"), F.max("date_time").cast("string")).first()
    return target_keys.where(F.col("date_time").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))


def load_batch(staged: DataFrame, target_keys: DataFrame, append, write_rejects) -> int:
    """Loads one batch against the given target keys.

    `append(df)` and `write_rejects(df)` perform the writes. The delta is
    persisted once (memory, spilling to disk) so the emptiness test, the
    rejects and the append do not recompute the anti-join; its count is taken
    on the write itself. Returns the number of appended rows.
    """
    delta = new_records(staged, keys_in_period(target_keys, staged)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if delta.isEmpty():
            log.info("no new rows; nothing written")
            return 0
        accepted, rejected = split_new_rows(delta)
        write_rejects(rejected)
        appended = Observation("appended")
        append(accepted.observe(appended, F.count("*").alias("n")))
        n = appended.get["n"]
        log.info("appended %s rows", n)
        return n
    finally:
        delta.unpersist()


def run_load(spark: SparkSession, staged_path: str, target_path: str, rejects_path: str) -> int:
    """Creates the target if absent (existing rows stay), fails on an empty
    staged snapshot, reads only the target's key columns, writes rejected rows
    with their violations, appends the rest and reports the count."""
    target_path = current_path(spark, target_path)
    target = stores.ensure_parquet_target(spark, target_path)
    staged = stores.scan_staged(spark, staged_path)
    Q.require_nonempty(staged, "staged")
    keys = stores.target_keys(target)
    return load_batch(
        staged, keys, append=lambda df: stores.append_target(df, target_path), write_rejects=lambda df: add_rejects(df, rejects_path)
    )


def run_load_jdbc(spark: SparkSession, staged: DataFrame, url: str, table: str, rejects_path: str, properties: dict | None = None) -> int:
    """The same load against a SQL target over JDBC."""
    stores.ensure_jdbc_target(spark, url, table, properties)
    Q.require_nonempty(staged, "staged")
    keys = stores.scan_jdbc_keys(spark, url, table, properties)
    return load_batch(
        staged,
        keys,
        append=lambda df: stores.append_jdbc(df, url, table, properties),
        write_rejects=lambda df: add_rejects(df, rejects_path),
    )


__all__ = ["S", "load_batch", "load_new_observations", "run_load", "run_load_jdbc"]
