"""Incremental load into the curated target: insert-only, first write wins.

New rows are staged rows whose (id, date_time) key the target does not hold,
by plain equality (a NULL key never matches). Only the target's two key columns
are read. The anti-join shuffles both sides on the key (AQE may broadcast the
target keys when their measured size is small); the target's keys grow without
bound, so no broadcast is forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow import schemas as S
from meteoflow.operators.quality import constraint_violations
from meteoflow.sources.stores import with_target_types


def new_records(staged: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Staged rows whose key is absent from the target, in curated order."""
    keys = target_keys.select(F.col("id").cast("bigint").alias("_tid"), F.col("date_time").alias("_tdt"))
    cond = (F.col("id") == F.col("_tid")) & (F.col("date_time") == F.col("_tdt"))
    return staged.join(keys, cond, "left_anti").select(*S.CURATED_NAMES)


def split_new_rows(new_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows as the target's types, rejected rows with violations).

    Duplicate keys are judged among the new rows themselves; every row of a
    repeated key is rejected, so the target never receives one silently.
    """
    labelled = constraint_violations(new_rows)
    ok = labelled.where(F.size("violations") == 0)
    bad = labelled.where(F.size("violations") > 0)
    return with_target_types(ok), bad


def rows_to_append(staged: DataFrame, target: DataFrame) -> DataFrame:
    """The rows an incremental load appends: new, and breaking no constraint."""
    accepted, _ = split_new_rows(new_records(staged, target.select(*S.CURATED_KEY)))
    return accepted
