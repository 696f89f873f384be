"""Fetching current weather for a table of locations over HTTP.

The location table is spread over `partitions` tasks (which caps concurrency
against the provider); each task calls the provider for its locations with up
to five attempts, waiting clamp(2^(n-1), 5, 15) seconds between them. Every
attempt becomes one row of the attempt log, with the response body as text,
so the responses are landed once and every later step reads the log instead
of calling the provider again (a retried task or a second action would).

The transport and the sleep are injected, so tests script the provider and
no network is needed. API keys are masked in every error text.
"""

from __future__ import annotations

import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow import schemas as S

MAX_ATTEMPTS = 5
TIMEOUT_S = 10
_APPID = re.compile(r"(?i)(appid=)[^&\s'\"]*")


def backoff_seconds(attempt: int) -> float:
    """Wait after failed attempt `attempt` (1-based): 5, 5, 5, 8."""
    return float(min(max(2 ** (attempt - 1), 5), 15))


def redact(text: str | None) -> str | None:
    return None if text is None else _APPID.sub(r"\1***", text)


def urllib_transport(url: str, params: dict, timeout: float) -> tuple[int | None, str | None, str | None]:
    """A plain HTTP GET: (status, body, error). 4xx/5xx keep their body."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", "replace") if e.fp else None
        return e.code, body, f"{e.code} Error: {e.reason} for url: {full}"
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e} url: {full}"


def _valid(status, body) -> bool:
    if status != 200 or body is None:
        return False
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


def fetch_partition(
    api_key: str,
    poll_id: int,
    transport: Callable = urllib_transport,
    sleep: Callable[[float], None] = time.sleep,
    url: str = "",
    clock: Callable[[], float] = time.time,
):
    """The per-task fetch loop, for `mapInPandas` over the location table."""

    def run(batches):
        for loc in batches:
            rows = []
            for r in loc.itertuples(index=False):
                for attempt in range(1, MAX_ATTEMPTS + 1):
                    started = clock()
                    if pd.isna(r.lat) or pd.isna(r.lon):
                        status, body, error = None, None, "location has no coordinates"
                    else:
                        status, body, error = transport(url, {"lat": r.lat, "lon": r.lon, "appid": api_key}, TIMEOUT_S)
                    rows.append(
                        {
                            "attempt_id": (int(poll_id) * 1_000_000 + int(r.location_id)) * 10 + attempt,
                            "poll_id": int(poll_id),
                            "location_id": int(r.location_id),
                            "attempt": attempt,
                            "requested_at": pd.Timestamp(int(started * 1_000_000), unit="us", tz="UTC"),
                            "http_status": status,
                            "latency_ms": int((clock() - started) * 1000),
                            "error": redact(error),
                            "body": body,
                        }
                    )
                    if _valid(status, body) or error == "location has no coordinates":
                        break
                    if attempt < MAX_ATTEMPTS:
                        sleep(backoff_seconds(attempt))
            if rows:
                out = pd.DataFrame(rows)
                out["http_status"] = out["http_status"].astype("Int32")
                yield out

    return run


def fetch_observations(
    locations: DataFrame,
    api_key: str,
    poll_id: int,
    partitions: int = 4,
    transport: Callable = urllib_transport,
    sleep: Callable[[float], None] = time.sleep,
    url: str = "",
) -> DataFrame:
    """The attempt log of one poll of every location (schema of `poll_attempts`).

    `url` is the provider's current-weather endpoint; each request sends the
    location's `lat`, `lon` and the `appid` key.

    Write the result once (for example append it to the landed log) before
    resolving it: recomputing this DataFrame calls the provider again.
    """
    locs = locations.select("location_id", "lat", "lon").repartition(partitions, "location_id")
    log = locs.mapInPandas(fetch_partition(api_key, poll_id, transport, sleep, url), S.POLL_ATTEMPTS)
    return log.select(*[F.col(f.name).cast(f.dataType) for f in S.POLL_ATTEMPTS.fields])
