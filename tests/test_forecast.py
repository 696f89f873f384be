"""The temperature forecast: its rows, what it may see, and its error."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meteoflow import catalog
from meteoflow.operators.learn import forecast_next_hour_temperature

CUTOFF = dt.datetime(2025, 7, 1)
NEAR, FAR = dt.timedelta(minutes=45), dt.timedelta(minutes=90)
SCHEMA = "id long, date_time timestamp_ntz, temperature_celsius double"


def forecast(spark, rows):
    staged = spark.createDataFrame(rows, SCHEMA)
    found = forecast_next_hour_temperature(staged, F.lit(str(CUTOFF)).cast("timestamp_ntz")).collect()
    assert len({(r.id, r.date_time) for r in found}) == len(found)
    return {(r.id, r.date_time): r.forecast for r in found}


def due(rows):
    """{(id, time): (temperature, latest value more than 45 minutes older)} of the rows to forecast."""
    places = defaultdict(lambda: defaultdict(list))
    for i, at, temp in rows:
        if None not in (i, at, temp):
            places[i][at].append(temp)
    found = {}
    for i, times in places.items():
        for at in times:
            if at >= CUTOFF and any(NEAR <= at - t <= FAR for t in times):
                older = max((t for t in times if at - t > NEAR), default=None)
                found[i, at] = sum(times[at]) / len(times[at]), older and sum(times[older]) / len(times[older])
    return found


def made_up(rng, noise):
    """Rows of six places with a daily cycle; some are exactly 45 minutes apart."""
    rows = []
    for i in range(6):
        at = dt.datetime(2025, 6, 15)
        while at < dt.datetime(2025, 7, 4):
            rows.append((i, at, i + 8 * math.sin(at.hour / 24 * 2 * math.pi) + rng.gauss(0, noise)))
            at += dt.timedelta(minutes=rng.choice([45, 46, 60, 90, 200]))
    return rows


def test_sees_only_rows_more_than_45_minutes_older(spark):
    rng = random.Random(2)
    rows = made_up(rng, 2.0) + [(None, CUTOFF, 1.0), (1, None, 1.0), (1, CUTOFF, None)]
    # A place with nothing but two rows 45 minutes apart.
    rows += [(77, CUTOFF + NEAR, 3.0), (77, CUTOFF + 2 * NEAR, 4.0)]
    before = forecast(spark, rows)
    assert before.keys() == due(rows).keys()
    assert all(math.isfinite(x) for x in before.values())
    # Other values from some time on change no forecast for up to 45 minutes after it.
    turn = dt.datetime(2025, 7, 2)
    after = forecast(spark, [(i, at, t if at is None or t is None or at < turn else t + 50) for i, at, t in rows])
    early = [key for key in before if key[1] <= turn + NEAR]
    assert early and [after[k] for k in early] == pytest.approx([before[k] for k in early])


def test_no_rows_before_the_cutoff(spark):
    rows = [(1, CUTOFF + k * NEAR, float(k)) for k in range(4)]
    assert forecast(spark, rows).keys() == due(rows).keys()
    assert forecast(spark, []) == {}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_beats_repeating_the_latest_value(spark, data_root, folder):
    rows = [tuple(r) for r in catalog.staged(spark, f"{data_root}/{folder}").select("id", "date_time", "temperature_celsius").collect()]
    found, expected = forecast(spark, rows), due(rows)
    assert found.keys() == expected.keys()
    both = [(abs(found[k] - t), abs(old - t)) for k, (t, old) in expected.items() if old is not None]
    errors = [sum(x) / len(both) for x in zip(*both)]
    print(len(both), errors)
    assert errors[0] < errors[1]
