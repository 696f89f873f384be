import datetime as dt
import math

import duckdb
import pytest

from meteoflow import catalog, oracle

QUERIES = {
    "to_celsius": catalog.to_celsius_report,
    "compass_point": catalog.compass_report,
    "local_observation_time": catalog.local_time_report,
    "primary_condition": catalog.primary_condition_report,
    "scan_locations": catalog.scan_locations,
    "name_collisions": catalog.name_collisions,
    "target_value_audit": catalog.target_value_audit,
    "min_gap_filter": catalog.min_gap_filter,
    "curate_observations": catalog.curate_observations,
    "daily_city_weather": catalog.daily_city_weather,
    "daily_coverage": catalog.daily_coverage,
}
TABLES = ["raw_observations", "poll_attempts", "locations", "curated_target"]


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    want = _rows(con.execute(oracle.STATEMENTS[name]).fetchall())
    got = _rows(QUERIES[name](spark, path).collect())
    assert got == want
