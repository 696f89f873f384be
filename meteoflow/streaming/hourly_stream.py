"""Per place and local hour, a running count and mean Celsius temperature of
landed observations, kept in Spark's state store and merged into a snapshot.

Copies (same arrival number) are dropped however late they land, and no row is
dropped for lateness: neither the arrival numbers seen nor the groups expire, so
the state grows with the arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions import epoch_to_local
from meteoflow.functions.conversions import KELVIN_OFFSET, start_of_hour
from meteoflow.streaming.gap_stream import _list_batches

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("obs", T.LongType()),
        T.StructField("temp_sum", T.DoubleType()),
        T.StructField("temp_n", T.LongType()),
    ]
)


def hourly_place_aggregate(raw_stream: DataFrame) -> DataFrame:
    deduped = raw_stream.dropDuplicates(["seq"])
    obs = deduped.where(F.col("id").isNotNull() & F.col("dt").isNotNull())
    temp = F.col("main.temp") - F.lit(KELVIN_OFFSET)
    hour = start_of_hour(epoch_to_local(F.col("dt")))
    return obs.groupBy("id", hour.alias("hour")).agg(
        F.count("*").alias("obs"), F.sum(temp).alias("temp_sum"), F.count(temp).alias("temp_n")
    )


def merge_into_snapshot(path: str):
    """foreachBatch: replaces the updated (id, hour) rows in a versioned snapshot."""

    def merge(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        prior = [b for b in _list_batches(spark, path) if b < batch_id]
        old = (
            spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{path}/batch={prior[-1]}")
            if prior
            else spark.createDataFrame([], SNAPSHOT_SCHEMA)
        )
        upd = updates.select(*SNAPSHOT_SCHEMA.fieldNames())
        kept = old.join(upd.select("id", "hour"), ["id", "hour"], "left_anti")
        kept.unionByName(upd).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return merge


def snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The latest snapshot as id, hour, obs, avg_temp."""
    ids = _list_batches(spark, path)
    snap = (
        spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{path}/batch={ids[-1]}")
        if ids
        else spark.createDataFrame([], SNAPSHOT_SCHEMA)
    )
    return snap.select("id", "hour", "obs", (F.col("temp_sum") / F.col("temp_n")).alias("avg_temp"))


def start_hourly_stream(raw_stream: DataFrame, snapshot_path: str, checkpoint: str, available_now: bool = True):
    writer = (
        hourly_place_aggregate(raw_stream)
        .writeStream.outputMode("update")
        .foreachBatch(merge_into_snapshot(snapshot_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()
