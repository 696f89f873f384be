"""Rewriting the raw store by date.

The hourly ingest appends a few small files each time and never looks back, so a
scan of one week opens every file there is. Compaction writes the same rows by the
calendar date of their observation, in few files for each date.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import epoch_to_local
from meteoflow.functions.conversions import ARGENTINA_ZONE
from meteoflow.operators.quality import require_nonempty
from meteoflow.sources.stores import append_raw
from meteoflow.sources.versions import current_path, publish

log = logging.getLogger(__name__)
DATE = "observation_date"


def by_observation_date(store: DataFrame, zone: str = ARGENTINA_ZONE) -> DataFrame:
    """The store's rows with the local date of `dt`, dealt out for writing by date.

    Spark measures the dates as it shuffles: small ones share a task, and one that is
    too large for a task is split. NULL times have a NULL date of their own. In
    each file rows are in the order of time, so that a scan can skip parts of it.
    """
    dated = store.drop(DATE).withColumn(DATE, epoch_to_local(F.col("dt"), zone).cast("date"))
    return dated.hint("rebalance", DATE).sortWithinPartitions(DATE, "dt")


def compact_store(store: DataFrame, path: str) -> DataFrame:
    """Writes the store by date as the next version of the table at `path` and reads it back."""
    written = publish(by_observation_date(store), path, partition_by=[DATE])
    rows = store.sparkSession.read.schema(by_observation_date(store).schema).parquet(written)
    return rows.select(*store.drop(DATE).columns, DATE)


def run_compaction(spark: SparkSession, store_path: str) -> int:
    """Compacts the raw store at `store_path` and returns its rows.

    Rows and columns stay as they are, fields outside the declared schema included.
    Readers that ask `current_path` for the store see the old files until the new
    ones are complete.
    """
    store = spark.read.option("mergeSchema", True).parquet(current_path(spark, store_path))
    require_nonempty(store, "raw")
    count = compact_store(store, store_path).count()
    log.info("compacted rows: %s", count)
    return count


def append_documents(docs: DataFrame, store_path: str) -> None:
    """Appends documents to the raw store as it is laid out now, by date once it has been compacted."""
    path = current_path(docs.sparkSession, store_path)
    if path == store_path:
        append_raw(docs, path)
    else:
        by_observation_date(docs).write.mode("append").partitionBy(DATE).parquet(path)


def observed_between(store: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of a compacted store observed from `start` until before `end`; only files of their dates are read.

    Both times need a time zone.
    """
    first, after = (F.lit(int(t.timestamp())).cast("long") for t in (start, end))
    date = lambda second: epoch_to_local(second).cast("date")
    return store.where((F.col("dt") >= first) & (F.col("dt") < after) & F.col(DATE).between(date(first), date(after)))
