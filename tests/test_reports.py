"""Reports over curated rows, against plain loops over the same rows."""

import datetime as dt
from collections import Counter
from itertools import groupby, pairwise
from statistics import fmean, pstdev

import pytest

from meteoflow import catalog

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def staged(spark, folder):
    return catalog.curate_observations(spark, folder).collect()


def grouped(rows, key, value):
    found = {}
    for row in rows:
        found.setdefault(key(row), []).append(value(row))
    return found


def observed(staged, *columns):
    return [r for r in staged if all(r[c] is not None for c in ("id", "date_time", *columns))]


def same(frame, keys, want):
    """The report's rows by key equal `want`; numbers may differ by rounding."""
    got = {tuple(r[:keys]): tuple(r[keys:]) for r in frame.collect()}
    assert got.keys() == want.keys() and len(want)
    for key, values in want.items():
        assert all(a == b or a == pytest.approx(b) for a, b in zip(got[key], values, strict=True)), key


def test_hourly_province_temperature(spark, folder, staged):
    hour = lambda r: (r.province, r.date_time.replace(minute=0, second=0))
    want = {}
    for key, temperatures in grouped([r for r in staged if r.date_time is not None], hour, lambda r: r.temperature_celsius).items():
        known = [t for t in temperatures if t is not None]
        want[key] = (len(temperatures), fmean(known) if known else None)
    frame = catalog.hourly_province_temperature(spark, folder)
    same(frame.select("province", "hour", "obs", "avg_temp"), 2, want)


def test_shares_of_winds_and_conditions(spark, folder, staged):
    placed = [r for r in staged if r.id is not None]
    totals, want = Counter(r.id for r in placed), {}
    for key, speeds in grouped(placed, lambda r: (r.id, r.wind_direction_card), lambda r: r.wind_speed_mps).items():
        known = [s for s in speeds if s is not None]
        want[key] = (len(speeds), len(speeds) / totals[key[0]], fmean(known) if known else None)
    same(catalog.wind_rose(spark, folder), 2, want)
    totals, counts = Counter(r.province for r in staged), Counter((r.province, r.weather_main) for r in staged)
    same(catalog.condition_frequency(spark, folder), 2, {k: (n, n / totals[k[0]]) for k, n in counts.items()})


def test_hottest_places_and_day_length(spark, folder, staged):
    highest = grouped(observed(staged, "temperature_celsius"), lambda r: (r.date_time.date(), r.id), lambda r: r.temperature_celsius)
    want = {}
    for day, own in groupby(sorted((day, -max(t), i) for (day, i), t in highest.items()), lambda x: x[0]):
        want |= {(day, rank): (i, -t) for rank, (_, t, i) in enumerate([*own][:5], 1)}
    same(catalog.daily_top_hottest(spark, folder), 2, want)
    suns = grouped(observed(staged, "sunrise_ts", "sunset_ts"), lambda r: (r.id, r.date_time.date()), lambda r: (r.sunrise_ts, r.sunset_ts))
    spans = {key: (min(a for a, _ in own), max(b for _, b in own)) for key, own in suns.items()}
    same(catalog.day_length(spark, folder), 2, {key: (a, b, (b - a).total_seconds() / 60) for key, (a, b) in spans.items()})


def test_gaps_and_episodes_cross_midnight(spark, folder, staged):
    times = grouped(observed(staged), lambda r: r.id, lambda r: r.date_time)
    gaps = [(i, a, b, int((b - a).total_seconds())) for i, own in times.items() for a, b in pairwise(sorted(set(own)))]
    same(catalog.observation_gaps(spark, folder), 2, {g[:2]: g[2:] for g in gaps if g[3] > 10_800})
    by_key = grouped(observed(staged), lambda r: (r.id, r.date_time), lambda r: r.weather_main)
    single, want = sorted(((i, t, x[0]) for (i, t), x in by_key.items() if len(x) == 1), key=lambda x: x[:2]), {}
    for (i, condition), run in groupby(single, lambda x: (x[0], x[2])):
        run = [*run]
        want[i, run[0][1]] = (condition, run[-1][1], len(run))
    same(catalog.condition_episodes(spark, folder).select("id", "started", "weather_main", "ended", "obs"), 2, want)


def test_frost_streaks(spark, folder, staged):
    lowest = grouped(observed(staged, "temperature_celsius"), lambda r: (r.id, r.date_time.date()), lambda r: r.temperature_celsius)
    frost, want = {key: min(t) for key, t in lowest.items() if min(t) < 0}, {}
    for i, day in frost:
        if (i, day - DAY) not in frost:
            days = [day]
            while (i, days[-1] + DAY) in frost:
                days.append(days[-1] + DAY)
            if len(days) > 1:
                want[i, day] = (days[-1], len(days), min(frost[i, d] for d in days))
    same(catalog.frost_streaks(spark, folder), 2, want)


def test_rolling_means_and_anomalies(spark, folder, staged):
    by_key, want = grouped(observed(staged), lambda r: (r.id, r.date_time), lambda r: r.temperature_celsius), {}
    means = {k: fmean(known) if (known := [t for t in own if t is not None]) else None for k, own in by_key.items()}
    by_id = grouped(means.items(), lambda x: x[0][0], lambda x: (x[0][1], x[1]))
    for i, t in means:
        last = [x for s, x in by_id[i] if t - DAY < s <= t]
        known = [x for x in last if x is not None]
        want[i, t] = (len(last), fmean(known) if known else None)
    same(catalog.rolling_24h_temperature(spark, folder), 2, want)
    found = []
    for i, own in grouped([r for r in staged if r.id is not None and r.temperature_celsius is not None], lambda r: r.id, lambda r: (str(r.date_time), r.temperature_celsius)).items():
        mean, deviation = fmean(t for _, t in own), pstdev([t for _, t in own])
        found += [(i, at, t) for at, t in own if deviation > 0 and abs(t - mean) >= 3 * deviation]
    assert sorted((r.id, str(r.date_time), r.temperature_celsius) for r in catalog.temperature_anomalies(spark, folder).collect()) == sorted(found)


def test_keys_of_target_and_staged_rows(spark, folder, staged):
    keys = Counter((r.id, r.date_time) for r in observed(staged))
    assert {(r.id, r.date_time): r.rows for r in catalog.duplicate_key_report(spark, folder).collect()} == {k: n for k, n in keys.items() if n > 1}
    target = {(r.id, r.date_time) for r in spark.read.parquet(f"{folder}/curated_target.parquet").collect()}
    count = lambda found: Counter(i for i, _ in found)
    both, old, new = count(target & keys.keys()), count(target - keys.keys()), count(keys.keys() - target)
    same(catalog.reconcile_target(spark, folder), 1, {(i,): (both[i], old[i], new[i]) for i in {i for i, _ in target | keys.keys()}})
