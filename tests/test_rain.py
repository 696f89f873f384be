"""Rain systems against a flood fill over plain rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from meteoflow import catalog
from meteoflow.operators import components
from meteoflow.operators.rain import track_rain_systems

SCHEMA = "seq long, dt long, coord struct<lon: double, lat: double>, rain struct<`1h`: double>, cells string"


def flood(rows):
    """{(system, epoch hour): [boxes, reports, latitude, longitude, most rain]} from (seq, dt, (lon, lat), (rain,), ...)."""
    boxes = defaultdict(list)
    for seq, at, coord, rain, *_ in rows:
        if at is not None and coord and None not in coord and rain and rain[0] is not None and rain[0] > 0:
            boxes[coord[1] * 2 // 1, coord[0] * 2 // 1, at // 3600].append((seq, coord[1], coord[0], rain[0]))
    found, left = {}, set(boxes)
    while left:
        system, reached = [], [left.pop()]
        while reached:
            y, x, t = box = reached.pop()
            system.append(box)
            near = {b for b in left if max(abs(b[0] - y), abs(b[1] - x), abs(b[2] - t)) <= 1}
            left -= near
            reached += near
        first = min(r[0] for b in system for r in boxes[b])
        for hour in {b[2] for b in system}:
            own = [b for b in system if b[2] == hour]
            seen = [r for b in own for r in boxes[b]]
            n = len(seen)
            found[first, hour] = [len(own), n, sum(r[1] for r in seen) / n, sum(r[2] for r in seen) / n, max(r[3] for r in seen)]
    return found


def check(result, rows):
    expected = flood(rows)
    got = {(r.system_id, int(r.hour.timestamp()) // 3600): [r.cells, r.reports, r.latitude, r.longitude, r.max_rain_mm] for r in result.collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values), key
    return expected


def test_systems_equal_a_flood_fill(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(-7200, 90_000), (rng.uniform(-4, 4), rng.uniform(-4, 4)), (rng.choice([0.0, 0.1, 2.5, None]),), "x") for i in range(700)]
    # A long chain in one direction, a busy box, and rows that are no reports.
    rows += [(5000 - i, 200_000 + i * 3600, (60 + i / 2, -30.0), (1.0,), None) for i in range(40)]
    rows += [(6000 + i, 500_000, (0.0, 0.0), (i / 10,), None) for i in range(300)]
    rows += [(9000, None, (0.0, 0.0), (1.0,), None), (9001, 5, None, (1.0,), None), (9002, 5, (None, 1.0), (1.0,), None), (9003, 5, (1.0, 1.0), None, None)]
    # Both sides of the date line, in the same hour.
    rows += [(9100, 900_000, (179.9, 0.0), (1.0,), None), (9101, 900_000, (-179.9, 0.0), (1.0,), None)]
    systems = check(track_rain_systems(spark.createDataFrame(rows, SCHEMA)), rows)
    assert sum(1 for system, _ in systems if system == 4961) == 40
    assert {(9100, 250), (9101, 250)} <= systems.keys()


def test_boxes_and_links_are_not_broadcast(spark, monkeypatch):
    plans, write = [], components.materialize
    plan = lambda frame: frame._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(components, "FEW_LINKS", 0)
    monkeypatch.setattr(components, "materialize", lambda frame, label: plans.append(plan(frame)) or write(frame, label))
    rows = [(i, i * 3600, (0.0, 0.0), (1.0,), None) for i in range(20)]
    systems = track_rain_systems(spark.createDataFrame(rows, SCHEMA))
    check(systems, rows)
    plans.append(plan(systems))
    assert len(plans) > 2 and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans)


def test_without_rain_there_are_no_systems(spark):
    assert track_rain_systems(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_observations(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    kept = catalog.min_gap_filter(spark, path).select("seq", "dt", "coord", "rain").collect()
    assert check(catalog.track_rain_systems(spark, path), kept)
