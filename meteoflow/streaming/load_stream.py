"""Streaming load: each micro-batch of kept observations is flattened and
loaded like the batch load, against the target's keys plus the keys appended
by earlier micro-batches. Appends and rejects are written per batch id, so a
replayed batch overwrites its own earlier attempt and the target never gets a
duplicate; an empty micro-batch writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import schemas as S
from meteoflow.operators.flatten import flatten_observations
from meteoflow.plans.load import load_batch
from meteoflow.streaming.gap_stream import read_batches


def curated_loader(spark: SparkSession, target: DataFrame, appended_path: str, rejects_path: str):
    """An `on_kept` callback for the gap stream that loads kept rows."""

    def load(kept: DataFrame, batch_id: int) -> None:
        staged = flatten_observations(kept)
        earlier = read_batches(spark, appended_path, S.TARGET, before=batch_id).select(*S.CURATED_KEY)
        keys = target.select(*S.CURATED_KEY).unionByName(earlier)
        load_batch(
            staged,
            keys,
            append=lambda df: df.write.mode("overwrite").parquet(f"{appended_path}/batch={batch_id}"),
            write_rejects=lambda df: df.write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}"),
        )

    return load


def appended_rows(spark: SparkSession, appended_path: str) -> DataFrame:
    return read_batches(spark, appended_path, S.TARGET).select(*[F.col(c) for c in S.CURATED_NAMES])
