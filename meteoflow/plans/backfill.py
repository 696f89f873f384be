"""Backfill: landed observations that the gap rule dropped although their place has a hole there.

The rule goes by name and by arrival. So it drops what comes late, and what comes
under a name that several places share. Looking at each place by itself, and at
what is stored before and after, many of these rows are wanted after all.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import gap as G
from meteoflow.plans.compact import append_documents
from meteoflow.sources import stores
from meteoflow.sources.scratch import materialize
from meteoflow.sources.versions import current_path

log = logging.getLogger(__name__)


def missing_observations(landed: DataFrame, stored: DataFrame, gap: int = G.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Landed rows that lie at least `gap` seconds from every stored row of their place, and from each other.

    A place is an `id`. Rows are taken in the order of time, then arrival, so of several
    that are too close to each other the first is taken. Rows without id or time
    are never taken. Rows with the `seq` of a stored one are copies of it.
    """
    free = landed.where(F.col("id").isNotNull() & F.col("dt").isNotNull()).select("seq", "id", "dt")
    free = free.join(stored.select("seq"), "seq", "left_anti")
    # Stored rows less than `gap` away are in the same span of that length or in one beside it.
    span = F.floor(F.col("dt") / gap)
    near = stored.where(F.col("id").isNotNull() & F.col("dt").isNotNull()).select("id", "dt").distinct()
    near = near.select(F.col("id").alias("near_id"), F.col("dt").alias("near_dt"), F.explode(F.array(span - 1, span, span + 1)).alias("near_span"))
    close = (F.col("id") == F.col("near_id")) & (span == F.col("near_span")) & (F.abs(F.col("dt") - F.col("near_dt")) < gap)
    free = free.join(near, close, "left_anti")
    # What is left can only be too close to each other: the gap rule again, in the order of time.
    taken = G.kept_arrivals(free, gap, key="id", time="dt", order=["dt", "seq"]).select("seq")
    return landed.join(taken, "seq", "left_semi").dropDuplicates(["seq"]).select(*landed.columns)


def backfill_raw_store(landed: DataFrame, gap: int = G.DEFAULT_GAP_SECONDS) -> DataFrame:
    """The rows that a backfill adds to the store that the gap rule leaves of `landed`."""
    return missing_observations(landed, materialize(G.min_gap_filter(landed, gap).select("seq", "id", "dt"), "stored"), gap)


def run_backfill(spark: SparkSession, landed: DataFrame, store_path: str) -> int:
    """Appends what is missing to the raw store at `store_path` and returns the rows added; a second run adds none."""
    stored = stores.scan_raw(spark, current_path(spark, store_path))
    rows = materialize(missing_observations(landed, stored), "recovered")
    append_documents(rows, store_path)
    count = rows.count()
    log.info("recovered rows: %s", count)
    return count
