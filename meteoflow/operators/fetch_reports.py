"""Reports over the fetch log: failure rates, retry patterns, stale locations
and places whose provider name differs from the configured city.

Requests are resolved once per (poll_id, location_id) by a partial aggregate;
the location list joins as a dimension on its unique id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.operators import attempts as A
from meteoflow.operators.asof import asof_previous
from meteoflow.sources.scratch import materialize


def _locations(locations: DataFrame) -> DataFrame:
    return locations.dropDuplicates(["location_id"])


def fetch_failure_rates(attempts: DataFrame, locations: DataFrame) -> DataFrame:
    """Per configured location: requests, failed, failure_rate, retried successes."""
    r = A.resolve_fetch_attempts(attempts)
    per = r.groupBy("location_id").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("outcome") == "failed", 1)).alias("failed"),
        F.count(F.when((F.col("outcome") == "success") & (F.col("attempts") > 1), 1)).alias("retried"),
    )
    out = _locations(locations).select("location_id").join(per, "location_id", "left")
    req = F.coalesce("requests", F.lit(0)).cast("bigint")
    failed = F.coalesce("failed", F.lit(0)).cast("bigint")
    return out.select(
        "location_id",
        req.alias("requests"),
        failed.alias("failed"),
        F.when(req > 0, failed / req).alias("failure_rate"),
        F.coalesce("retried", F.lit(0)).cast("bigint").alias("retried"),
    )


def retry_distribution(attempts: DataFrame) -> DataFrame:
    """Per (outcome, attempts): requests, and the sorted statuses seen in their logs."""
    r = A.resolve_fetch_attempts(attempts)
    counts = r.groupBy("outcome", "attempts").agg(F.count("*").alias("requests"))
    statuses = (
        A.distinct_attempts(attempts)
        .where(F.col("http_status").isNotNull())
        .select(*A.REQUEST_KEY, "http_status")
        .distinct()
        .join(r.select(*A.REQUEST_KEY, "outcome", "attempts"), A.REQUEST_KEY, "inner")
        .groupBy("outcome", "attempts")
        .agg(F.collect_set("http_status").alias("_s"))
    )
    out = counts.join(statuses, ["outcome", "attempts"], "left")
    return out.select(
        "outcome",
        "attempts",
        "requests",
        F.array_sort(F.coalesce("_s", F.array().cast("array<int>"))).cast("array<int>").alias("statuses"),
    )


def stale_locations(attempts: DataFrame, locations: DataFrame, polls: int = 24) -> DataFrame:
    """Locations whose latest successful poll is at least `polls` polls behind the
    log's last poll, or that never succeeded."""
    r = A.resolve_fetch_attempts(attempts)
    # The log's last poll: one number from one aggregate.
    last = attempts.agg(F.max("poll_id")).first()[0]
    ok = r.where(F.col("outcome") == "success").groupBy("location_id").agg(F.max("poll_id").alias("last_success_poll"))
    loc = _locations(locations).select("location_id", F.col("lat").isNotNull().alias("has_lat"))
    j = loc.join(ok, "location_id", "left")
    stale = F.col("last_success_poll").isNull()
    if last is not None:
        stale = stale | (F.col("last_success_poll") <= F.lit(int(last) - polls))
    return j.where(stale).select("location_id", "last_success_poll", "has_lat")


def normalise_place(name: Column) -> Column:
    """Outer white space trimmed, inner runs collapsed to one space, lower case."""
    collapsed = F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " ")
    return F.lower(collapsed)


def name_mismatch(attempts: DataFrame, locations: DataFrame) -> DataFrame:
    """(location_id, provider name) pairs whose name differs from the city."""
    docs = A.successful_documents(attempts).select(
        "location_id", A.parse_document(F.col("payload")).getField("name").alias("name")
    )
    loc = _locations(locations).select("location_id", "city")
    j = docs.join(loc, "location_id", "left")
    same = normalise_place(F.col("city")).eqNullSafe(normalise_place(F.col("name")))
    differ = F.col("name").isNull() | ~same
    return j.where(differ).groupBy("location_id", "city", "name").agg(F.count("*").alias("requests")).select(
        "location_id", "city", "name", "requests"
    )


def failed_fetch_impact(attempts: DataFrame, stored: DataFrame, longest_s: int = 10800) -> DataFrame:
    """Each failed request beside the stored observations of its place around it.

    A location's place is the provider's id in its latest successful document that
    has one. `in_hole` tells whether the observations before and after the request
    are more than `longest_s` seconds apart; it is NULL where either is missing.
    Both are looked up in blocks of time, so a busy place is spread over many tasks.
    """
    documents = A.document_verdicts(A.successful_documents(attempts)).where("id is not null")
    places = documents.groupBy("location_id").agg(F.max_by("id", F.struct("requested_at", "success_attempt_id")).alias("place_id"))
    sent = attempts.groupBy(*A.REQUEST_KEY).agg(F.min("requested_at").alias("sent_at"))
    failed = A.resolve_fetch_attempts(attempts).where("outcome = 'failed'").select(*A.REQUEST_KEY)
    # On a doubled clock a request stands behind the observations of its own second.
    probes = failed.join(sent, A.REQUEST_KEY).join(places, "location_id", "left").withColumn("clock", 2 * F.unix_seconds("sent_at") + 1)
    probes = materialize(probes, "failed-requests")
    times = stored.where("id is not null and dt is not null").select(F.col("id").alias("place_id"), (2 * F.col("dt")).alias("clock"), "dt").distinct()
    times = materialize(times.join(probes.select("place_id").distinct(), "place_id", "left_semi"), "observed-times")

    blocks = int(attempts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    back = lambda rows: rows.withColumn("clock", -F.col("clock"))
    found = asof_previous(probes, times.withColumnRenamed("dt", "previous"), ["place_id"], "clock", "previous", blocks)
    found = asof_previous(back(found), back(times.withColumnRenamed("dt", "next")), ["place_id"], "clock", "next", blocks)
    gap = F.col("next") - F.col("previous")
    return found.select(
        *A.REQUEST_KEY,
        "sent_at",
        "place_id",
        F.timestamp_seconds("previous").alias("previous_at"),
        F.timestamp_seconds("next").alias("next_at"),
        gap.alias("gap_seconds"),
        (gap > longest_s).alias("in_hole"),
    )
