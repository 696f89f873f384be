import json

import pytest
from pyspark.sql import functions as F

from meteoflow import schemas as S
from meteoflow.operators import attempts as A
from meteoflow.plans.poll import run_poll
from meteoflow.sources.fetch import backoff_seconds, fetch_observations
from meteoflow.sources.stores import ensure_catalog_target
from meteoflow.sources.tables import read_table

# Made-up key and documents for a scripted provider.
KEY = "made-up-key-123"
DOC = json.dumps({"coord": {"lon": -58.0, "lat": -34.0}, "dt": 1752801398, "name": "Sample Town", "main": {"temp": 280}})


def scripted(answers_by_lat):
    calls = {}

    def transport(url, params, timeout):
        lat = round(params["lat"], 4)
        i = calls.get(lat, 0)
        calls[lat] = i + 1
        answers = answers_by_lat[lat]
        status, body, error = answers[min(i, len(answers) - 1)]
        if error:
            error = f"{error} for url: {url}?lat={params['lat']}&appid={params['appid']}"
        return status, body, error

    return transport


def test_backoff():
    assert [backoff_seconds(a) for a in (1, 2, 3, 4)] == [5, 5, 5, 8]


def test_fetch_retries_and_failures(spark):
    locs = spark.createDataFrame(
        [(1, "P1", "A", -1.0, -1.0), (2, "P2", "B", -2.0, -2.0), (3, "P3", "C", -3.0, -3.0), (4, "P4", "D", None, -4.0)],
        "location_id bigint, province string, city string, lat double, lon double",
    )
    transport = scripted(
        {
            -1.0: [(200, DOC, None)],
            -2.0: [(500, "", "500 Server Error"), (None, None, "Read timed out"), (200, DOC, None)],
            -3.0: [(401, '{"cod":401}', "401 Client Error")],
        }
    )
    waits = []
    log = fetch_observations(locs, KEY, 7, partitions=2, transport=transport, sleep=waits.append)
    rows = log.collect()
    per = {}
    for r in rows:
        per.setdefault(r.location_id, []).append(r)
    assert len(per[1]) == 1
    assert len(per[2]) == 3
    assert len(per[3]) == 5
    assert len(per[4]) == 1 and per[4][0].http_status is None
    assert all(KEY not in (r.error or "") for r in rows)
    resolved = {r.location_id: r for r in A.resolve_fetch_attempts(log).collect()}
    assert resolved[1].outcome == "success" and resolved[1].attempts == 1
    assert resolved[2].outcome == "success" and resolved[2].attempts == 3
    assert resolved[3].outcome == "failed" and resolved[3].attempts == 5 and resolved[3].last_status == 401
    assert "***" in resolved[3].error and KEY not in resolved[3].error
    assert resolved[4].outcome == "failed"


def test_a_poll_is_fetched_once(spark, scratch):
    rows = [(i, "P", "A", -1.0 - i, -1.0) for i in range(6)]
    spark.createDataFrame(rows, "location_id bigint, province string, city string, lat double, lon double").write.parquet(f"{scratch}/locations.parquet")
    calls = f"{scratch}/calls"

    def transport(url, params, timeout):
        with open(calls, "a") as out:
            out.write(f"{params['lat']}\n")
        return 200, DOC.replace("Sample Town", f"Town {params['lat']}"), None

    run = lambda: run_poll(spark, f"{scratch}/locations.parquet", f"{scratch}/log", f"{scratch}/store", f"{scratch}/target", 7, KEY, transport=transport)
    assert run()["inserted"] == 6
    assert run()["inserted"] == 0
    with open(calls) as asked:
        assert sorted(asked.read().split()) == sorted(str(r[3]) for r in rows)


def test_attempts_with_one_number_all_count(spark):
    # Made-up log: a place polled twice within the hour, which numbers its attempts from 1 again.
    log = spark.createDataFrame([(i, 7, 1, number, 500) for i, number in enumerate([1, 2, 1, 2, 2])], "attempt_id long, poll_id long, location_id long, attempt int, http_status int")
    log = log.withColumns({"requested_at": F.timestamp_seconds("attempt_id"), "error": F.lit(None).cast("string"), "body": F.lit("")})
    assert A.resolve_fetch_attempts(log.union(log)).first().attempts == 5


def test_catalog_target_limits_the_compass_label(spark, scratch):
    table = ensure_catalog_target(spark, "curated_test", "target", f"{scratch}/target")
    assert table.schema.fieldNames() == S.CURATED_NAMES
    created = spark.sql("SHOW CREATE TABLE curated_test.target").first()[0]
    spark.sql("DROP DATABASE curated_test CASCADE")
    assert "wind_direction_card VARCHAR(7)" in created


def _resolve_model(rows):
    """Plain model of request resolution over distinct log records."""
    by_req = {}
    for r in {r.attempt_id: r for r in rows}.values():
        if 1 <= r.attempt <= 5:
            by_req.setdefault((r.poll_id, r.location_id), []).append(r)
    out = {}
    for k, atts in by_req.items():
        atts.sort(key=lambda r: (r.requested_at, r.attempt, r.attempt_id))
        ok = None
        for a in atts:
            try:
                valid = a.http_status == 200 and isinstance(json.loads(a.body), dict)
            except (TypeError, ValueError):
                valid = False
            if valid:
                ok = a
                break
        if ok:
            out[k] = ("success", ok.attempt, ok.attempt_id, 200)
        else:
            last = atts[-1]
            out[k] = ("failed", len(atts), None, last.http_status)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resolution_matches_model(spark, data_root, folder):
    log = read_table(spark, f"{data_root}/{folder}", "poll_attempts")
    truth = _resolve_model(log.collect())
    got = {
        (r.poll_id, r.location_id): (r.outcome, r.attempts, r.success_attempt_id, r.last_status)
        for r in A.resolve_fetch_attempts(log).collect()
    }
    assert got == truth
    errors = A.resolve_fetch_attempts(log).where(F.col("error").contains("appid=")).collect()
    assert all("appid=***" in r.error for r in errors)


def test_parse_flags_bad_values_keeping_others(spark):
    # Made-up bodies: a fraction in a BIGINT field, a truncated body, an integer temperature.
    rows = [
        (1, 200, '{"dt": 1.5, "name": "X", "main": {"temp": 280}}'),
        (2, 200, '{"coord": {"lon": -58'),
        (3, 200, '{"dt": 100, "name": "Y", "main": {"temp": 281}, "rain": {"1h": 0.3}}'),
        (4, 500, "<html></html>"),
    ]
    df = spark.createDataFrame(rows, "attempt_id bigint, http_status int, body string")
    got = {r.attempt_id: r for r in A.parse_payloads(df).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].dt is None and got[1].name == "X" and got[1].main.temp == 280.0 and got[1].malformed
    assert got[2].coord is None and got[2].malformed
    assert got[3].dt == 100 and not got[3].malformed and "rain" in got[3].payload
