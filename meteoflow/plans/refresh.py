"""Ingest, transform and incremental load in sequence: landed fetch attempts
become new curated rows appended to the target."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators.flatten import flatten_observations
from meteoflow.plans.curate import documents_as_raw, run_curate
from meteoflow.plans.ingest import ingest_parts, run_ingest
from meteoflow.plans.load import load_new_observations, run_load

log = logging.getLogger(__name__)


def refresh_curated(locations: DataFrame, attempts: DataFrame, target: DataFrame) -> DataFrame:
    """The curated rows an end-to-end run appends to the target."""
    kept = ingest_parts(locations, attempts).kept
    staged = flatten_observations(documents_as_raw(kept))
    return load_new_observations(staged, target)


def run_refresh(spark: SparkSession, locations_path: str, attempts: DataFrame, store: str, target_path: str) -> dict:
    """Runs all three jobs and returns the counts of each.

    Under the folder `store` it appends kept documents to `raw`, replaces the
    snapshot `staged`, and adds rejected documents to `quarantine` and rejected
    rows to `rejects`, each with its reason. New rows go to the table at
    `target_path`. A second run over the same attempts adds nothing anywhere.
    """
    counts = run_ingest(spark, locations_path, attempts, f"{store}/raw", f"{store}/quarantine")
    counts["staged"] = run_curate(spark, f"{store}/raw", f"{store}/staged")
    counts["appended"] = run_load(spark, f"{store}/staged", target_path, f"{store}/rejects")
    log.info("refresh counts: %s", counts)
    return counts
