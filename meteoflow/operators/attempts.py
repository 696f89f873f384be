"""The fetch log: one row per HTTP attempt, up to five per request.

A request is (poll_id, location_id). Attempts are taken in the order they were
sent (request time, then attempt number, then log id); the first one with status 200 whose body is a complete JSON object decides the
request as a success. Everything here is a partial aggregate per request or a
row-wise expression, so no step gathers a request's log anywhere but in the
aggregate's buffer (at most five attempts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow import schemas as S
from meteoflow.functions import redact_api_key

MAX_ATTEMPTS = 5
REQUEST_KEY = ["poll_id", "location_id"]
CORRUPT = "_corrupt_record"


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object (truncated text, text after the
    object, HTML, arrays and empty strings are not)."""
    # As the only element of an array, the text is read to its end.
    only = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(body).isNotNull() & only, F.lit(False))


def valid_response(status: Column, body: Column) -> Column:
    return F.coalesce(status == 200, F.lit(False)) & is_json_object(body)


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """Drops repeated log records (copies share attempt_id) and attempts outside 1..5."""
    return attempts.dropDuplicates(["attempt_id"]).where(F.col("attempt").between(1, MAX_ATTEMPTS))


def resolve_fetch_attempts(attempts: DataFrame) -> DataFrame:
    """One row per request: outcome, attempts used, deciding status and error.

    outcome 'success': attempts is the first valid attempt's number and
    success_attempt_id its log id. outcome 'failed': attempts counts the distinct
    log ids. last_status is the deciding attempt's status; error is the
    last attempt's transport error with any API key masked.
    """
    # Bodies are judged where they are read; only the verdict is shuffled.
    judged = attempts.select(
        *REQUEST_KEY, "attempt", "attempt_id", "requested_at", "http_status", "error",
        valid_response(F.col("http_status"), F.col("body")).alias("_ok"),
    )
    log = distinct_attempts(judged)
    # Attempts in the order they were sent. A place polled more than once within
    # one poll hour logs the same attempt numbers again; time order then decides,
    # which is also the order in which a stream sees them.
    position = F.struct("requested_at", "attempt", "attempt_id")
    ok_position = F.when(F.col("_ok"), position)
    agg = log.groupBy(*REQUEST_KEY).agg(
        F.min(ok_position).alias("_first"),
        F.count("*").alias("_n"),
        F.max_by(F.struct("http_status", "error"), position).alias("_last"),
    ).withColumn("_first_ok", F.col("_first.attempt")).withColumn("_ok_id", F.col("_first.attempt_id"))
    success = F.col("_first_ok").isNotNull()
    return agg.select(
        *REQUEST_KEY,
        F.when(success, F.lit("success")).otherwise(F.lit("failed")).alias("outcome"),
        F.when(success, F.col("_first_ok")).otherwise(F.col("_n")).cast("int").alias("attempts"),
        F.when(success, F.col("_ok_id")).alias("success_attempt_id"),
        F.when(success, F.lit(200)).otherwise(F.col("_last.http_status")).cast("int").alias("last_status"),
        F.when(~success, redact_api_key(F.col("_last.error"))).alias("error"),
    )


def successful_documents(attempts: DataFrame) -> DataFrame:
    """The deciding attempt of each successful request, with its body as `payload`.

    Columns: success_attempt_id, poll_id, location_id, requested_at, payload.
    """
    decided = resolve_fetch_attempts(attempts).where(F.col("outcome") == "success")
    bodies = attempts.where(F.col("http_status") == 200).select(
        F.col("attempt_id").alias("success_attempt_id"), "requested_at", F.col("body").alias("payload")
    )
    joined = decided.select("success_attempt_id", *REQUEST_KEY).join(bodies, "success_attempt_id", "inner")
    return joined.dropDuplicates(["success_attempt_id"])


def parse_document(payload: Column, schema: T.StructType = S.DOCUMENT) -> Column:
    """Parses a JSON body by field name into `schema`, plus a corrupt-record field.

    A JSON integer fits a DOUBLE field; a value that does not fit its field is
    NULL and sets the corrupt-record field, leaving the other fields intact.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(payload, with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false"})


def parse_payloads(attempts: DataFrame) -> DataFrame:
    """Every distinct 200 response parsed into the document schema.

    malformed is true when the body is not one complete JSON object (all fields
    NULL then) or when some value does not fit its declared type.
    """
    ok = attempts.where(F.col("http_status") == 200).dropDuplicates(["attempt_id"])
    parsed = ok.select("attempt_id", F.col("body").alias("payload"), parse_document(F.col("body")).alias("_doc"))
    is_obj = is_json_object(F.col("payload"))
    fields = [F.when(is_obj, F.col(f"_doc.{f.name}")).alias(f.name) for f in S.DOCUMENT.fields]
    malformed = (~is_obj) | F.col(f"_doc.{CORRUPT}").isNotNull()
    return parsed.select("attempt_id", *fields, malformed.alias("malformed"), "payload")


def enrich_province(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Tags each document with the province of the *requested* location.

    Matching is on our request id, never on the provider's name or coordinates;
    any province the document carries is replaced. The location list is a
    dimension table joined on its unique id (AQE broadcasts it when small).
    """
    dim = locations.select("location_id", F.col("province").alias("_province")).dropDuplicates(["location_id"])
    out = docs.join(dim, "location_id", "left")
    if "province" in docs.columns:
        out = out.drop("province")
    return out.withColumnRenamed("_province", "province")


def enrich_province_report(attempts: DataFrame, locations: DataFrame) -> DataFrame:
    """success_attempt_id, location_id, name (from the body), province."""
    docs = successful_documents(attempts)
    named = docs.select(
        "success_attempt_id",
        "location_id",
        parse_document(F.col("payload")).getField("name").alias("name"),
    )
    return enrich_province(named, locations).select("success_attempt_id", "location_id", "name", "province")


def document_verdicts(docs: DataFrame) -> DataFrame:
    """Adds name, id, dt (parsed) and reject_reason to successful documents.

    reject_reason is 'missing_dt' when dt is absent, NULL or not an integer;
    otherwise NULL. Missing wind, empty conditions and unknown fields are fine.
    """
    doc = parse_document(F.col("payload"))
    return docs.withColumn("_doc", doc).select(
        *docs.columns,
        F.col("_doc.id").alias("id"),
        F.col("_doc.name").alias("name"),
        F.col("_doc.dt").alias("dt"),
        F.when(F.col("_doc.dt").isNull(), F.lit("missing_dt")).alias("reject_reason"),
    )


def reject_bad_documents(attempts: DataFrame) -> DataFrame:
    """success_attempt_id, name, dt (NULL when rejected), reject_reason."""
    return document_verdicts(successful_documents(attempts)).select("success_attempt_id", "name", "dt", "reject_reason")
