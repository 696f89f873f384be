"""The hourly ingest as a stream: attempt records come in as they land, documents go
to the raw store.

Two rules follow each other, and both look back over everything before: a request
is settled by its first valid response, and a document is kept if it is 45 minutes
newer than the last one kept of its name. What a micro-batch needs from earlier ones is
read from what they have written:

  raw/batch=<n>/                 the documents kept, a store that the transform reads
  quarantine/batch=<n>/          the documents rejected, with the reason
  settled/batch=<n>/day=<d>/     requests with a valid response, by the day of their poll
  counts/batch=<n>/              inserted, skipped and rejected documents
  marks/batch=<n>/               the greatest time kept of each name, up to this batch

Everything is written by batch number, the marks last. So a batch that Spark repeats
after a failure starts from the same state and overwrites its own traces. Requests
are looked up by day: only the days that a batch has records of are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoflow.operators import gap as G
from meteoflow.operators.attempts import REQUEST_KEY
from meteoflow.plans.ingest import KEPT_COLUMNS, ingest_parts, judged_documents
from meteoflow.sources.scratch import materialize
from meteoflow.sources.versions import numbered_folders

MARKS = T.StructType([T.StructField("name", T.StringType()), T.StructField("dt", T.LongType())])
SETTLED = T.StructType([T.StructField(c, T.LongType()) for c in (*REQUEST_KEY, "day")])
COUNTS = T.StructType([T.StructField(c, T.LongType()) for c in ("inserted", "skipped", "rejected")])
STORED = T.StructType([T.StructField(c, T.StringType() if c in ("province", "name", "payload") else T.LongType()) for c in KEPT_COLUMNS])


def _day() -> Column:
    return F.floor(F.col("poll_id") / 24).cast("long").alias("day")


def _written(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None, last: bool = False) -> DataFrame:
    """What complete batches have written, all of them or only the last, if given those before a batch."""
    numbers = [n for n in numbered_folders(spark, path, "batch") if before is None or n < before]
    if not numbers:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/batch={n}" for n in (numbers[-1:] if last else numbers)]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def _unsettled(attempts: DataFrame, settled: DataFrame) -> DataFrame:
    """The attempts whose request has no valid response yet."""
    first, last = attempts.select(_day()).agg(F.min("day"), F.max("day")).first()
    known = settled.where(F.col("day").between(first, last)).select(*REQUEST_KEY)
    return attempts.join(known, REQUEST_KEY, "left_anti")


def ingest_batch(locations: DataFrame, path: str, store: DataFrame | None = None, gap: int = G.DEFAULT_GAP_SECONDS) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function that ingests attempt records into the folder `path`.

    `store` holds documents of an earlier raw store (KEPT_COLUMNS). The first batch
    continues from them, and their requests are settled.
    """

    def run(attempts: DataFrame, number: int) -> None:
        spark = attempts.sparkSession
        marks = _written(spark, f"{path}/marks", MARKS, number, last=True)
        settled = _written(spark, f"{path}/settled", SETTLED, number)
        if store is not None:
            marks = marks.unionByName(store.groupBy("name").agg(F.max("dt").alias("dt")))
            settled = settled.unionByName(store.select(*REQUEST_KEY, _day()))
        attempts = attempts.where(F.col("poll_id").isNotNull() & F.col("location_id").isNotNull())
        documents = materialize(judged_documents(locations, _unsettled(attempts, settled)), "documents")

        def write(frame: DataFrame, name: str, **options) -> None:
            frame.write.mode("overwrite").parquet(f"{path}/{name}/batch={number}", **options)

        parts = ingest_parts(locations, attempts, marks, gap, documents)
        write(parts.kept.select(*KEPT_COLUMNS), "raw")
        write(parts.rejected, "quarantine")
        write(documents.select(*REQUEST_KEY, _day()), "settled", partitionBy="day")
        kept = spark.read.schema(STORED).parquet(f"{path}/raw/batch={number}")
        totals = documents.agg(F.count("*").alias("n"), F.count("reject_reason").alias("rejected")).join(kept.agg(F.count("*").alias("inserted")))
        write(totals.select("inserted", (F.col("n") - F.col("inserted") - F.col("rejected")).alias("skipped"), "rejected"), "counts")
        write(marks.unionByName(kept.select("name", "dt")).groupBy("name").agg(F.max("dt").alias("dt")), "marks")

    return run


def start_ingest_stream(
    attempts: DataFrame,
    locations: DataFrame,
    path: str,
    checkpoint: str,
    store: DataFrame | None = None,
    gap: int = G.DEFAULT_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Starts the ingest over a stream of attempt records.

    Records arrive in the order of `requested_at`, those of equal time together. The
    stream takes all that has landed and stops, or looks for more at the interval
    `every`. Started again with the same `checkpoint`, it goes on where it stopped.
    """
    writer = attempts.writeStream.foreachBatch(ingest_batch(locations, path, store, gap)).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents that the stream has kept."""
    return _written(spark, f"{path}/raw", STORED)


def ingest_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row with the documents inserted, skipped and rejected so far."""
    return _written(spark, f"{path}/counts", COUNTS).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS.fieldNames()])
