"""Hourly ingest: resolve each location's fetch from the attempt log, tag the
province of the requested location, reject documents without a usable time,
apply the 45-minute gap rule per provider name in arrival order, and append
the kept documents whole to the raw store.

Arrival order is the successful attempt's requested_at, then attempt_id; the
gap rule takes that pair as a lexicographic order, so no tie is broken by
chance.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import attempts as A
from meteoflow.operators import gap as G
from meteoflow.operators.quality import EmptyInputError
from meteoflow.plans.compact import append_documents
from meteoflow.sources import stores
from meteoflow.sources.scratch import materialize
from meteoflow.sources.tables import scan_locations
from meteoflow.sources.versions import current_path

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ["_arrival_us", "success_attempt_id"]
OUTCOMES = ["inserted", "skipped", "rejected", "failed"]
KEPT_COLUMNS = ["attempt_id", "poll_id", "location_id", "province", "id", "name", "dt", "payload"]


@dataclass
class IngestParts:
    """The labelled pieces of one ingest run."""

    documents: DataFrame  # every successful document with its verdict
    kept: DataFrame  # documents the gap rule keeps (KEPT_COLUMNS + requested_at)
    rejected: DataFrame  # documents rejected with a reason
    failed: DataFrame  # requests without a success


def judged_documents(locations: DataFrame, attempts: DataFrame) -> DataFrame:
    """The document of each successful request, with province, verdict and arrival."""
    docs = A.enrich_province(A.successful_documents(attempts), locations)
    return A.document_verdicts(docs).withColumn("_arrival_us", F.unix_micros("requested_at"))


def ingest_parts(
    locations: DataFrame,
    attempts: DataFrame,
    store: DataFrame | None = None,
    gap: int = G.DEFAULT_GAP_SECONDS,
    documents: DataFrame | None = None,
) -> IngestParts:
    """Builds the ingest as lazy DataFrames; `store` continues from stored rows, and
    `documents` are the judged documents where a run has them written already."""
    resolved = A.resolve_fetch_attempts(attempts)
    docs = judged_documents(locations, attempts) if documents is None else documents
    accepted = docs.where(F.col("reject_reason").isNull())
    start = None
    if store is not None:
        start = store.where(F.col("dt").isNotNull()).groupBy("name").agg(F.max("dt").alias("hw"))
    kept_keys = G.kept_arrivals(accepted, gap, key="name", time="dt", order=ARRIVAL_ORDER, start=start)
    kept = accepted.join(kept_keys, ARRIVAL_ORDER, "left_semi").select(
        F.col("success_attempt_id").alias("attempt_id"), "poll_id", "location_id", "province", "id", "name", "dt",
        "payload", "requested_at",
    )
    rejected = docs.where(F.col("reject_reason").isNotNull()).select(
        F.col("success_attempt_id").alias("attempt_id"), "poll_id", "location_id", "province", "payload", "reject_reason"
    )
    failed = resolved.where(F.col("outcome") == "failed")
    return IngestParts(documents=docs, kept=kept, rejected=rejected, failed=failed)


def ingest_observations(locations: DataFrame, attempts: DataFrame, gap: int = G.DEFAULT_GAP_SECONDS) -> DataFrame:
    """The documents one ingest run keeps, starting from an empty store."""
    return ingest_parts(locations, attempts, None, gap).kept.select(*KEPT_COLUMNS)


def ingest_summary(locations: DataFrame, attempts: DataFrame, gap: int = G.DEFAULT_GAP_SECONDS) -> DataFrame:
    """outcome, n for inserted, skipped, rejected and failed (all four rows).

    Every successful document gets one label, so inserted + skipped + rejected
    equals the successful requests.
    """
    parts = ingest_parts(locations, attempts, None, gap)
    kept_ids = parts.kept.select(F.col("attempt_id").alias("success_attempt_id"), F.lit(True).alias("_kept"))
    labelled = parts.documents.join(kept_ids, "success_attempt_id", "left").select(
        F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
        .when(F.col("_kept"), F.lit("inserted"))
        .otherwise(F.lit("skipped"))
        .alias("outcome")
    )
    labelled = labelled.unionByName(parts.failed.select(F.lit("failed").alias("outcome")))
    counts = labelled.groupBy("outcome").agg(F.count("*").alias("n"))
    spark = attempts.sparkSession
    every = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(counts, "outcome", "left").select("outcome", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def run_ingest(
    spark: SparkSession,
    locations_path: str,
    attempts: DataFrame,
    raw_store_path: str,
    quarantine_path: str,
    gap: int = G.DEFAULT_GAP_SECONDS,
) -> dict:
    """Runs one ingest: reads the location list with its explicit schema, fails
    when no request succeeded, quarantines rejected documents with a reason,
    appends kept documents to the raw store (continuing from what it holds) and
    returns the counts. A document that is in quarantine already isn't added again.
    API keys never reach the logs or the error column.
    """
    locations = scan_locations(spark, locations_path)
    stored = current_path(spark, raw_store_path)
    store = stores.scan_raw_documents(spark, stored) if stores.path_exists(spark, stored) else None
    documents = materialize(judged_documents(locations, attempts), "documents")
    parts = ingest_parts(locations, attempts, store, gap, documents)
    if documents.isEmpty():
        raise EmptyInputError("stage 'fetch' has no successful request")
    rejected = parts.rejected
    if stores.path_exists(spark, quarantine_path):
        rejected = rejected.join(spark.read.schema(rejected.schema).parquet(quarantine_path).select("attempt_id"), "attempt_id", "left_anti")
    rejected.write.mode("append").parquet(quarantine_path)
    # Written once before the append, as the store that it continues from is the one it goes to.
    kept = materialize(parts.kept, "kept")
    append_documents(kept, raw_store_path)
    n = documents.agg(F.count("*").alias("fetched"), F.count("reject_reason").alias("rejected")).first()
    inserted = kept.count()
    counts = {
        "fetched": n.fetched,
        "inserted": inserted,
        "rejected": n.rejected,
        "skipped": n.fetched - inserted - n.rejected,
        "failed": parts.failed.count(),
    }
    log.info("ingest counts: %s", counts)
    return counts
