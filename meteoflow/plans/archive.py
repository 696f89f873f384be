"""Archiving: old observations leave the raw store once the curated target has them.

The ingest needs each name's newest observation, and the transform only what isn't
loaded yet. All else can go where neither job reads it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import schemas as S
from meteoflow.functions import epoch_to_local
from meteoflow.plans.compact import DATE, compact_store
from meteoflow.sources.scratch import materialize
from meteoflow.sources.versions import current_path, numbered_folders

log = logging.getLogger(__name__)
BATCH = "batch"


def archivable(store: DataFrame, target_keys: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """`seq` of the stored rows that may leave: observed before `cutoff`, loaded, and not the newest of their name.

    Names are compared exactly, and rows without one count as one name. Of a name's
    newest rows all stay. `cutoff` needs a time zone.
    """
    old = store.where(F.col("dt") < int(cutoff.timestamp())).select("seq", "id", "name", "dt", epoch_to_local(F.col("dt")).alias("date_time"))
    keys = target_keys.select(F.col("id").cast("long").alias("id"), "date_time")
    newest = store.groupBy(F.col("name").alias("newest_name")).agg(F.max("dt").alias("newest"))
    later = F.col("name").eqNullSafe(F.col("newest_name")) & (F.col("dt") < F.col("newest"))
    return old.join(keys, S.CURATED_KEY, "left_semi").join(newest, later, "left_semi").select("seq")


def remaining_store(store: DataFrame, target: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The stored rows that an archiving run leaves."""
    return store.join(archivable(store, target.select(*S.CURATED_KEY), cutoff), "seq", "left_anti").select(*store.columns)


def scan_archive(spark: SparkSession, archive_path: str) -> DataFrame | None:
    """All archived rows, or None before the first run that moved any."""
    batches = numbered_folders(spark, archive_path, BATCH)
    paths = [f"{archive_path}/{BATCH}={number}" for number in batches]
    return spark.read.option("mergeSchema", True).parquet(*paths) if paths else None


def run_archive(spark: SparkSession, store_path: str, archive_path: str, target_path: str, cutoff: dt.datetime) -> dict[str, int]:
    """Moves what may leave the raw store to the archive and returns the rows moved and stayed.

    The moved rows are written as a batch of their own, then the store without them as
    its next version; readers that ask `current_path` find the old store until then.
    A run that stopped in between left its batch complete and the store as it was.
    The next run finds those rows in the newest batch and doesn't write them again.
    """
    store = spark.read.option("mergeSchema", True).parquet(current_path(spark, store_path)).drop(DATE)
    target = spark.read.parquet(current_path(spark, target_path))
    leaving = materialize(archivable(store, target.select(*S.CURATED_KEY), cutoff), "leaving")
    moved = leaving.count()
    if moved:
        written = numbered_folders(spark, archive_path, BATCH)
        fresh = store.join(leaving, "seq", "left_semi")
        if written:
            fresh = fresh.join(spark.read.parquet(f"{archive_path}/{BATCH}={written[-1]}").select("seq"), "seq", "left_anti")
        if not fresh.isEmpty():
            taken = numbered_folders(spark, archive_path, BATCH, complete=False)
            fresh.select(*store.columns).write.parquet(f"{archive_path}/{BATCH}={taken[-1] + 1 if taken else 1}")
        stayed = compact_store(store.join(leaving, "seq", "left_anti").select(*store.columns), store_path).count()
    else:
        stayed = store.count()
    log.info("archived rows: %s, left in the store: %s", moved, stayed)
    return {"moved": moved, "stayed": stayed}
