"""Settling fetch requests as attempt records land.

A request is settled and emitted once as soon as a valid response arrives or its fifth
attempt does; afterwards its state only marks it settled, so later records and copies
of the same request change nothing. Until then the state holds the log ids of its
attempts. A record counts however late it lands: no state expires, and the state
grows by a few small numbers a request. Requests that never settle emit nothing.

Most requests have one attempt, and handing rows to Python costs more for each group than
for each row. So the requests of one poll share `SHARES` states, each with many places.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from meteoflow.functions import redact_api_key
from meteoflow.operators.attempts import MAX_ATTEMPTS, valid_response

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("success_attempt_id", T.LongType()),
        T.StructField("last_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)
#: Places that are settled, and for each attempt of the others its place and log id.
STATE_SCHEMA = T.StructType([T.StructField(name, T.ArrayType(T.LongType())) for name in ("settled", "open", "seen")])
#: States for each poll; as many tasks can work on one poll.
SHARES = 4


def _settle(key, batches, state):
    """Emits each request's outcome once; a copy of an attempt has an id that was seen before."""
    poll, share = key
    settled, places, ids = state.get if state.exists else ((), (), ())
    settled, seen = {int(x) for x in settled}, {}
    for place, attempt_id in zip(places, ids):
        seen.setdefault(int(place), set()).add(int(attempt_id))
    outcomes = []
    attempts = pd.concat(list(batches), ignore_index=True).sort_values(["requested_at", "attempt", "attempt_id"])
    columns = ["place", "attempt", "attempt_id", "ok", "http_status", "error"]
    for place, attempt, attempt_id, ok, status, error in zip(*[attempts[c].tolist() for c in columns]):
        if place in settled:
            continue
        known = seen.setdefault(place, set())
        known.add(attempt_id)
        request = (poll, None if pd.isna(share) else place)
        if ok:
            outcomes.append((*request, "success", attempt, attempt_id, 200, None))
        elif attempt == MAX_ATTEMPTS:
            outcomes.append((*request, "failed", len(known), None, None if pd.isna(status) else int(status), None if pd.isna(error) else error))
        else:
            continue
        # A settled request needs no memory of how it came to be.
        settled.add(place)
        del seen[place]
    waiting = [(place, attempt_id) for place, known in seen.items() for attempt_id in sorted(known)]
    state.update((sorted(settled), [place for place, _ in waiting], [attempt_id for _, attempt_id in waiting]))
    if outcomes:
        whole = {f.name: "Int32" if f.dataType == T.IntegerType() else "Int64" for f in OUTCOME_SCHEMA if f.dataType != T.StringType()}
        yield pd.DataFrame(outcomes, columns=OUTCOME_SCHEMA.fieldNames()).astype(whole)


def fetch_outcome_stream(attempts: DataFrame) -> DataFrame:
    """A streaming DataFrame of settled requests (append mode).

    Bodies are judged and transport errors redacted before anything is shuffled.
    """
    place = F.col("location_id")
    events = attempts.where(F.col("attempt").between(1, MAX_ATTEMPTS)).select(
        "poll_id",
        # Requests without a place have a share of their own, where all places count as 0.
        F.when(place.isNotNull(), F.pmod(F.xxhash64(place), F.lit(SHARES))).alias("share"),
        F.coalesce(place, F.lit(0)).alias("place"),
        "attempt",
        "attempt_id",
        "requested_at",
        "http_status",
        valid_response(F.col("http_status"), F.col("body")).alias("ok"),
        redact_api_key(F.col("error")).alias("error"),
    )
    return events.groupBy("poll_id", "share").applyInPandasWithState(_settle, OUTCOME_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
