"""One poll of the provider, from the request to new rows in the curated target.

A provider can't be asked for the same answer twice, and Spark computes a DataFrame
as often as it is used. So the answers land first, whole and once for each poll, and
everything after reads the landed log.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meteoflow import schemas as S
from meteoflow.plans.refresh import run_refresh
from meteoflow.sources.fetch import fetch_observations
from meteoflow.sources.tables import scan_locations
from meteoflow.sources.versions import numbered_folders

log = logging.getLogger(__name__)


def read_poll(spark: SparkSession, log_path: str, poll_id: int) -> DataFrame:
    """The landed attempts of one poll."""
    return spark.read.schema(S.POLL_ATTEMPTS).parquet(f"{log_path}/poll={poll_id}")


def land_poll(locations: DataFrame, log_path: str, poll_id: int, api_key: str, **fetching) -> DataFrame:
    """The attempts of one poll of all locations, fetched only if they haven't landed yet.

    They land in a folder of the poll's own, which counts once it is complete. After a run
    that stopped halfway, the poll is fetched anew. `fetching` goes to `fetch_observations`.
    """
    spark = locations.sparkSession
    if poll_id in numbered_folders(spark, log_path, "poll"):
        log.info("poll %s has landed already", poll_id)
    else:
        fetch_observations(locations, api_key, poll_id, **fetching).write.mode("overwrite").parquet(f"{log_path}/poll={poll_id}")
    return read_poll(spark, log_path, poll_id)


def run_poll(spark: SparkSession, locations_path: str, log_path: str, store: str, target_path: str, poll_id: int, api_key: str, **fetching) -> dict:
    """Fetches one poll and brings it through ingest, transform and load; returns the counts of each step."""
    attempts = land_poll(scan_locations(spark, locations_path), log_path, poll_id, api_key, **fetching)
    return run_refresh(spark, locations_path, attempts, store, target_path)
