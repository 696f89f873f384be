"""The 45-minute gap rule over a stream of landed observations.

Each micro-batch is processed with the batch algorithm (so a hot name is still
split across tasks), continuing from per-name high-water marks kept in a state
table. Outputs and state are written per batch id, so a batch that Spark
replays after a failure overwrites its own earlier attempt: nothing is lost or
repeated across restarts. The state has no watermark and no expiry, because
lateness is judged per name and never times out.

Layout under `state_path`:
  batch=<id>/            per-name marks after batch <id> (name, hw), plus the
                         greatest arrival number seen, as one row with name NULL
                         and is_seq_mark true.
  arrivals/batch=<id>/   the arrival numbers of batch <id>, to tell copies from
                         rows that land out of order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.operators import gap as G
from meteoflow.operators import observations as O
from meteoflow.sources.versions import numbered_folders

MARK_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("hw", T.LongType()),
        T.StructField("is_seq_mark", T.BooleanType()),
        T.StructField("batch", T.LongType()),
    ]
)

ARRIVAL_SCHEMA = T.StructType([T.StructField("seq", T.LongType())])


def _list_batches(spark: SparkSession, path: str) -> list[int]:
    return numbered_folders(spark, path, "batch")


@dataclass
class GapState:
    """Per-name marks of the gap rule, versioned by micro-batch id."""

    spark: SparkSession
    path: str

    def marks_before(self, batch_id: int) -> DataFrame:
        """The marks as they stood after the last committed batch before `batch_id`."""
        earlier = [b for b in _list_batches(self.spark, self.path) if b < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], MARK_SCHEMA)
        return self.spark.read.schema(MARK_SCHEMA).parquet(f"{self.path}/batch={earlier[-1]}")

    def arrivals_before(self, batch_id: int) -> DataFrame:
        """The arrival numbers of all batches before `batch_id`."""
        return read_batches(self.spark, f"{self.path}/arrivals", ARRIVAL_SCHEMA, before=batch_id)

    def write(self, batch_id: int, marks: DataFrame, arrivals: DataFrame) -> None:
        """Arrivals first: a batch counts as done once its marks are written."""
        arrivals.select("seq").distinct().write.mode("overwrite").parquet(f"{self.path}/arrivals/batch={batch_id}")
        marks.select(*[f.name for f in MARK_SCHEMA.fields if f.name != "batch"]).write.mode("overwrite").parquet(
            f"{self.path}/batch={batch_id}"
        )


def _new_marks(old: DataFrame, kept: DataFrame, batch: DataFrame) -> DataFrame:
    """Old marks merged with this batch's kept maxima and its greatest arrival."""
    name_marks = old.where(~F.col("is_seq_mark")).select("name", "hw").unionByName(
        kept.where(F.col("dt").isNotNull()).select("name", F.col("dt").alias("hw"))
    )
    per_name = name_marks.groupBy("name").agg(F.max("hw").alias("hw")).withColumn("is_seq_mark", F.lit(False))
    seq_mark = (
        old.where(F.col("is_seq_mark")).select("hw").unionByName(batch.select(F.col("seq").alias("hw")))
        .agg(F.max("hw").alias("hw"))
        .select(F.lit(None).cast("string").alias("name"), "hw", F.lit(True).alias("is_seq_mark"))
    )
    return per_name.unionByName(seq_mark)


def seen_arrival(marks: DataFrame) -> int | None:
    """The greatest arrival number processed so far (one number)."""
    row = marks.where(F.col("is_seq_mark")).agg(F.max("hw")).first()
    return None if row is None else row[0]


def fresh_rows(batch: DataFrame, seen: int | None, arrivals: DataFrame) -> DataFrame:
    """The batch without copies of rows that came in an earlier one.

    Only rows at or below the greatest arrival seen can be copies. They are looked
    up among the `arrivals` of their range, so a file that lands out of order is
    processed like any other.
    """
    lowest = None if seen is None else batch.agg(F.min("seq")).first()[0]
    if lowest is None or lowest > seen:
        return batch
    known = arrivals.where(F.col("seq").between(lowest, seen))
    return batch.join(known, "seq", "left_anti").select(*batch.columns)


def kept_in_batch(batch: DataFrame, marks: DataFrame, gap: int = G.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Rows of a micro-batch the rule keeps, continuing from the marks."""
    start = marks.where(~F.col("is_seq_mark")).select("name", F.col("hw").alias("dt"))
    return G.min_gap_incremental(batch, start, gap)


def labels_in_batch(batch: DataFrame, marks: DataFrame, gap: int = G.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Outcome labels of a micro-batch's rows, continuing from the marks."""
    start = marks.where(~F.col("is_seq_mark")).select("name", "hw")
    return O.late_data_outcomes(batch, gap, start=start)


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Union of committed per-batch outputs (all, or those before a batch id)."""
    ids = _list_batches(spark, path)
    if before is not None:
        ids = [b for b in ids if b < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/batch={b}" for b in ids])


def gap_stream_batch(
    kind: str,
    state_path: str,
    out_path: str,
    gap: int = G.DEFAULT_GAP_SECONDS,
    on_kept=None,
):
    """A foreachBatch function applying the gap rule with persistent marks.

    kind 'kept' writes the kept rows (all columns) per batch; 'labels' writes
    one outcome row per arrival; 'latest' upserts the newest kept row per name
    into a snapshot. `on_kept(kept, batch_id)` may load the kept rows further.
    Outputs are written before the marks, and both per batch id, so a replayed
    batch recomputes from the same marks and overwrites its own output.
    """

    def run(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state = GapState(spark, state_path)
        old = state.marks_before(batch_id)
        if kind == "labels":  # nothing else is read or held in memory
            batch_df = batch_df.select("seq", "name", "dt")
        batch = fresh_rows(batch_df, seen_arrival(old), state.arrivals_before(batch_id)).persist()
        try:
            if kind == "labels":
                labels = labels_in_batch(batch, old, gap).persist()
                labels.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
                kept = labels.where(F.col("outcome") == "kept").select("name", "dt")
            else:
                kept = kept_in_batch(batch, old, gap).persist()
                if kind == "kept":
                    kept.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
                elif kind == "latest":
                    upsert_latest(spark, kept, out_path, batch_id)
                if on_kept is not None:
                    on_kept(kept, batch_id)
            state.write(batch_id, _new_marks(old, kept, batch), batch)
            kept.unpersist()
        finally:
            batch.unpersist()

    return run


LATEST_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("dt", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("kept_rows", T.LongType()),
    ]
)


def upsert_latest(spark: SparkSession, kept: DataFrame, path: str, batch_id: int) -> None:
    """Merges a batch's kept rows into the per-name snapshot, as a new version."""
    prior = [b for b in _list_batches(spark, path) if b < batch_id]
    old = (
        spark.read.schema(LATEST_SCHEMA).parquet(f"{path}/batch={prior[-1]}")
        if prior
        else spark.createDataFrame([], LATEST_SCHEMA)
    )
    fresh = O.latest_per_key(kept).select(*LATEST_SCHEMA.fieldNames())
    both = old.unionByName(fresh)
    merged = both.groupBy("name").agg(
        F.max("dt").alias("dt"),
        F.max_by("seq", "dt").alias("seq"),
        F.max_by("id", "dt").alias("id"),
        F.sum("kept_rows").cast("bigint").alias("kept_rows"),
    )
    merged.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    ids = _list_batches(spark, path)
    if not ids:
        return spark.createDataFrame([], LATEST_SCHEMA)
    return spark.read.schema(LATEST_SCHEMA).parquet(f"{path}/batch={ids[-1]}")


def start_gap_stream(
    source: DataFrame,
    kind: str,
    state_path: str,
    out_path: str,
    checkpoint: str,
    gap: int = G.DEFAULT_GAP_SECONDS,
    on_kept=None,
    available_now: bool = True,
    every: str = "1 hour",
):
    """Starts the stream: drain what has landed (availableNow) or poll on a schedule."""
    writer = source.writeStream.foreachBatch(gap_stream_batch(kind, state_path, out_path, gap, on_kept)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
