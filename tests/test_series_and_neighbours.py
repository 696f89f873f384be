"""Hourly series, nearest places and backfill, against plain models."""

import datetime as dt
import math
import random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from meteoflow import catalog
from meteoflow import schemas as S
from meteoflow.operators.neighbours import nearest_places, neighbour_temperature_bias
from meteoflow.operators.series import READINGS, every_hour, hourly_weather_series
from meteoflow.plans.backfill import missing_observations, run_backfill
from meteoflow.sources.tables import read_table

HOUR = dt.timedelta(hours=1)


def series(rows):
    """{(id, hour): readings} by looking for the neighbours of every hour."""
    by_id, found = {}, {}
    for r in rows:
        if r.id is not None and r.date_time is not None:
            by_id.setdefault(r.id, {}).setdefault(r.date_time, []).append([getattr(r, c) for c in READINGS])
    for id_, times in by_id.items():
        means = {t: [fmean(known) if (known := [v[i] for v in vs if v[i] is not None]) else None for i in range(4)] for t, vs in times.items()}
        hour = min(means).replace(minute=0, second=0)
        while hour <= max(means):
            if hour >= min(means):
                found[id_, hour] = [at(hour, {t: v[i] for t, v in means.items() if v[i] is not None}) for i in range(4)]
            hour += HOUR
    return found


def at(hour, known):
    if hour in known:
        return known[hour]
    before, after = max((t for t in known if t < hour), default=None), min((t for t in known if t > hour), default=None)
    if before is None or after is None or after - before > 3 * HOUR:
        return None
    return known[before] + (known[after] - known[before]) * ((hour - before) / (after - before))


def test_hourly_series_matches_model(spark, data_root):
    staged = catalog.curate_observations(spark, f"{data_root}/odd")
    some = staged.where(F.col("id").isNull() | (F.pmod("id", F.lit(5)) == 0)).cache()
    # Made-up rows around midnight, with gaps of three hours exactly and a second more.
    rng, start = random.Random(9), dt.datetime(2025, 6, 1, 20)
    steps = [0, 3600, 10_800, 10_801, 1800, 1799, 5400, 10_800, 900, 600, 7000] * 3
    rows = [(1, start + dt.timedelta(seconds=sum(steps[:i])), rng.choice([None, 5.0, 9.5]), rng.choice([None, 40, 70]), 1000 + i, 2.5) for i in range(len(steps))]
    rows += [(1, start, 7.0, None, None, None), (2, start + dt.timedelta(minutes=5), 1.0, 1, 1, 1.0), (2, start + dt.timedelta(minutes=50), 1.0, 1, 1, 1.0)]
    made = spark.createDataFrame(rows, "id long, date_time timestamp_ntz, temperature_celsius double, humidity_percent int, pressure_hpa int, wind_speed_mps double")
    for frame in (some, made):
        want = series(frame.collect())
        got = {(r.id, r.hour): [r[c] for c in READINGS] for r in hourly_weather_series(frame).collect()}
        assert got.keys() == want.keys()
        for key, readings in want.items():
            assert got[key] == pytest.approx(readings, nan_ok=True) or all(a == b or a == pytest.approx(b) for a, b in zip(got[key], readings))


def near(places, count=5):
    def apart(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        return math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2

    return {i: sorted((j for j in places if j != i), key=lambda j: (round(apart(places[i], places[j]), 15), j))[:count] for i in places}


@pytest.mark.parametrize("count", [1, 4, 6, 400])
def test_nearest_places_match_all_pairs(spark, count):
    rng = random.Random(count)
    town = [(rng.gauss(-34, 0.02), rng.gauss(-58, 0.02)) for _ in range(count // 2)]
    places = dict(enumerate([*town, *[(-34.5, 179.999), (-34.5, -179.998), (90.0, 3.0), (89.99, -170.0)], *[(rng.uniform(-60, 60), rng.uniform(-180, 180)) for _ in range(count)]][:count]))
    if count == 400:
        places |= {1000 + i: (-12.5, -70.25) for i in range(30)}
    got = {}
    for r in nearest_places(spark.createDataFrame([(i, *p) for i, p in places.items()], "id long, latitude double, longitude double")).collect():
        got.setdefault(r.id, []).append(r.neighbour)
    assert {i: sorted(n) for i, n in got.items()} == {i: sorted(n) for i, n in near(places).items() if n}


def test_temperature_bias_matches_model(spark, data_root):
    staged = catalog.curate_observations(spark, f"{data_root}/odd").cache()
    hours, latest = {}, {}
    for r in staged.where("id is not null and date_time is not null and temperature_celsius is not null").collect():
        hours.setdefault(r.id, {}).setdefault(r.date_time.replace(minute=0, second=0), []).append(r.temperature_celsius)
        if r.latitude is not None and r.longitude is not None:
            latest[r.id] = max(latest.get(r.id, (dt.datetime.min, 0, 0)), (r.date_time, r.latitude, r.longitude))
    want = {}
    for i, others in near({i: x[1:] for i, x in latest.items()}).items():
        pairs = [(fmean(own), [fmean(hours[j][h]) for j in others if h in hours[j]]) for h, own in hours[i].items()]
        d = [own - fmean(around) for own, around in pairs if around]
        if d:
            want[i] = (len(d), fmean(d), fmean(map(abs, d)))
    got = {r.id: tuple(r)[1:] for r in neighbour_temperature_bias(staged).collect()}
    assert got.keys() == want.keys() and all(got[i] == pytest.approx(want[i]) for i in want)


def recovered(landed, stored, gap=2700):
    """seq of each row taken, one after another in the order of time."""
    times, known, taken = {}, {s for s, _, _ in stored}, []
    for _, i, t in stored:
        times.setdefault(i, []).append(t)
    for t, seq, i in sorted({(t, s, i) for s, i, t in landed if s not in known and i is not None and t is not None}):
        if all(abs(t - x) >= gap for x in times.get(i, []) if x is not None):
            times.setdefault(i, []).append(t)
            taken.append(seq)
    return sorted(taken)


def test_backfill_looks_both_ways(spark):
    stored = [(1, 7, 0), (2, 7, 9000), (3, None, 100), (4, 8, None)]
    landed = [*stored, (5, 7, 7000), (6, 7, 2000), (7, 7, 3000), (8, 7, 6000), (9, 7, 5000), (10, 9, 5), (11, 9, 5), (12, None, 9), (13, 9, -2695), (13, 9, -2695), (14, 9, 2706)]
    frame = lambda rows: spark.createDataFrame(rows, "seq long, id long, dt long")
    got = sorted(r.seq for r in missing_observations(frame(landed), frame(stored)).collect())
    assert got == recovered(landed, stored) == [7, 8, 10, 13, 14]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_matches_model_and_ends(spark, data_root, scratch, folder):
    raw, stored = read_table(spark, f"{data_root}/{folder}", "raw_observations"), catalog.min_gap_filter(spark, f"{data_root}/{folder}")
    plain = lambda frame: [tuple(r) for r in frame.select("seq", "id", "dt").collect()]
    got = catalog.backfill_raw_store(spark, f"{data_root}/{folder}")
    assert got.schema.fieldNames() == S.RAW_COLUMNS
    want = recovered(plain(raw), plain(stored))
    assert sorted(r.seq for r in got.select("seq").collect()) == want
    stored.write.parquet(f"{scratch}/store")
    assert run_backfill(spark, raw, f"{scratch}/store") == len(want) > 0
    assert run_backfill(spark, raw, f"{scratch}/store") == 0


def test_the_hours_of_many_places_are_made_in_many_tasks(spark):
    rows = spark.createDataFrame([(i, t) for i in range(100) for t in (1, 7200 + i)], "id long, t long")
    made = every_hour(rows).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.id, r.hour) for r in made) == [(i, hour) for i in range(100) for hour in (3600, 7200)]
    assert len({r.task for r in made}) > 4
