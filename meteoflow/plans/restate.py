"""Correction run: after a mended transform, the curated target gets the values that
the staged snapshot has now.

A load only adds keys that the target lacks, so rows that an older transform got
wrong would stay wrong for ever. Here a staged row replaces the one with its key.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meteoflow import schemas as S
from meteoflow.operators import quality as Q
from meteoflow.operators.load import split_new_rows
from meteoflow.plans.load import add_rejects
from meteoflow.sources import stores
from meteoflow.sources.scratch import materialize
from meteoflow.sources.versions import current_path, publish

log = logging.getLogger(__name__)
ACTIONS = ["kept", "replaced", "inserted"]


def restate_target(accepted: DataFrame, target: DataFrame) -> DataFrame:
    """The whole target after the run, with what happened to each row as `action`.

    `accepted` holds staged rows that break no constraint, in the target's types.
    Such a row takes the place of the one with its key whole, NULLs included; a
    row whose key isn't staged is kept as it is.
    """
    rows = F.struct(*S.CURATED_NAMES)
    new = accepted.select(*S.CURATED_KEY, rows.alias("_new"))
    joined = target.select(*S.CURATED_KEY, rows.alias("_old")).join(new, S.CURATED_KEY, "full_outer")
    action = F.when(F.col("_new").isNull(), "kept").when(F.col("_old").isNull(), "inserted").otherwise("replaced")
    return joined.select(F.coalesce("_new", "_old").alias("_row"), action.alias("action")).select("_row.*", "action")


def restate_curated(staged: DataFrame, target: DataFrame) -> DataFrame:
    """`restate_target` with the staged rows that break no constraint."""
    accepted, _ = split_new_rows(staged)
    return restate_target(accepted, target)


def run_restate(spark: SparkSession, staged_path: str, target_path: str, rejects_path: str) -> dict[str, int]:
    """Replaces the target by its corrected version and returns the rows per action.

    Readers that ask `current_path` for the target see the old rows until the new
    ones are complete. Staged rows that break a constraint go to `rejects_path` with
    the reasons, once however often the job runs. A second run changes nothing.
    """
    staged = stores.scan_staged(spark, staged_path)
    Q.require_nonempty(staged, "staged")
    target = stores.ensure_parquet_target(spark, current_path(spark, target_path))
    accepted, rejected = split_new_rows(staged)
    add_rejects(rejected, rejects_path)
    done = Observation("actions")
    counts = [F.count_if(F.col("action") == action).alias(action) for action in ACTIONS]
    publish(restate_target(materialize(accepted, "accepted"), target).observe(done, *counts).drop("action"), target_path)
    log.info("restated target: %s", done.get)
    return dict(done.get)
