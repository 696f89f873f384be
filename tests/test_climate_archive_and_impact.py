"""The monthly report, the archive of the raw store, and failed fetches beside stored data, against plain models."""

import datetime as dt
from collections import defaultdict

import pytest

from meteoflow import catalog
from meteoflow.operators.climate import monthly_climate_report
from meteoflow.plans.archive import remaining_store, run_archive, scan_archive
from meteoflow.sources.tables import read_table
from meteoflow.sources.versions import current_path

EPOCH = dt.datetime(1970, 1, 1)
LOCAL = dt.timedelta(hours=-3)


def climate(rows):
    """Every month and group by itself, from (id, province, time, temperature)."""
    groups = defaultdict(list)
    for row in rows:
        if row[3] is not None:
            month = row[2].date().replace(day=1)
            for group in [("place", None, row[0]), ("province", row[1], None), ("all", None, None)]:
                groups[month, *group].append(row)
    found = {}
    for key, own in groups.items():
        days = defaultdict(list)
        for i, _, at, temp in own:
            days[i, at.date()].append(temp)
        mean = sum(sum(x) / len(x) for x in days.values()) / len(days)
        high, low = min(own, key=lambda r: (-r[3], r[2], r[0])), min(own, key=lambda r: (r[3], r[2], r[0]))
        frost = sum(min(x) < 0 for x in days.values())
        found[key] = [len(own), len({r[0] for r in own}), mean, frost, high[3], high[0], high[2], low[3], low[0], low[2]]
    for (month, *group), values in found.items():
        before = found.get(((month - dt.timedelta(days=1)).replace(day=1), *group))
        values.append(before and before[2])
    return found


def assert_climate(got, want):
    rounded = lambda values: [round(x, 9) if isinstance(x, float) else x for x in values]
    assert {tuple(r[:4]): rounded(r[4:]) for r in got} == {key: rounded(values) for key, values in want.items()}
    assert len(got) == len(want)


def test_monthly_report_of_small_rows(spark):
    at = lambda month, day, hour=0: dt.datetime(2025, month, day, hour)
    rows = [
        (1, "A", at(1, 31, 23), -1.0),
        (1, "A", at(2, 1), 5.0),
        (1, "B", at(2, 1, 4), -3.0),
        (1, "A", at(2, 2), 5.0),
        (2, None, at(2, 1), 5.0),
        (2, "a", at(4, 1), 0.0),
        (2, "a", at(4, 2), None),
        (3, "A", at(5, 1), None),
    ]
    curated = spark.createDataFrame(rows, "id int, province string, date_time timestamp_ntz, temperature_celsius double")
    assert_climate(monthly_climate_report(curated).collect(), climate(rows))
    assert monthly_climate_report(curated.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_report_covers_target_and_new_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    loaded = read_table(spark, path, "curated_target").unionByName(catalog.load_new_observations(spark, path))
    rows = [tuple(r) for r in loaded.select("id", "province", "date_time", "temperature_celsius").collect()]
    assert_climate(catalog.monthly_climate_report(spark, path).collect(), climate(rows))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_and_store_hold_every_row_once(spark, data_root, scratch, folder):
    path = f"{data_root}/{folder}"
    stored = catalog.min_gap_filter(spark, path).persist()
    keys = {(r.id, r.date_time) for r in read_table(spark, path, "curated_target").collect()}
    rows, newest = stored.select("seq", "id", "name", "dt").collect(), {}
    for r in rows:
        newest[r.name] = max(newest.get(r.name, r.dt), r.dt)
    cutoff = int(catalog.DEFAULT_CUTOFF.timestamp())
    local = lambda seconds: EPOCH + dt.timedelta(seconds=seconds) + LOCAL
    leaves = {r.seq for r in rows if r.dt < cutoff and (r.id, local(r.dt)) in keys and r.dt < newest[r.name]}
    stays = {r.seq for r in rows} - leaves
    left = catalog.archive_raw_store(spark, path)
    assert leaves and sorted(r.seq for r in left.select("seq").collect()) == sorted(stays) and left.schema == stored.schema

    stored.write.parquet(f"{scratch}/raw")
    run = lambda: run_archive(spark, f"{scratch}/raw", f"{scratch}/archive", f"{path}/curated_target.parquet", catalog.DEFAULT_CUTOFF)
    # As if a run had stopped between the archive and the store: its batch is there, the store is unchanged.
    stored.where(stored.seq.isin(sorted(leaves)[:5])).write.parquet(f"{scratch}/archive/batch=1")
    assert run() == {"moved": len(leaves), "stayed": len(stays)}
    archive, store = scan_archive(spark, f"{scratch}/archive"), spark.read.parquet(current_path(spark, f"{scratch}/raw"))
    both = archive.select(*stored.columns).union(store.select(*stored.columns))
    assert both.exceptAll(stored).isEmpty() and stored.exceptAll(both).isEmpty()
    assert run() == {"moved": 0, "stayed": len(stays)}


def test_newest_row_of_each_name_stays(spark):
    rows = [(1, 7, None, 0), (2, 7, None, 9000), (3, 8, "a", 0), (4, 8, "A", 0), (5, None, "a", 3600), (6, 8, "a", 7200), (7, 9, "a", None)]
    store = spark.createDataFrame(rows, "seq long, id long, name string, dt long")
    keys = [(i, EPOCH + LOCAL + dt.timedelta(seconds=s)) for i in (7, 8) for s in (0, 3600, 7200, 9000)]
    target = spark.createDataFrame(keys, "id int, date_time timestamp_ntz")
    left = remaining_store(store, target, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    assert sorted(r.seq for r in left.collect()) == [2, 4, 5, 6, 7]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failed_requests_beside_stored_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    sent, places = {}, {}
    for r in catalog._attempts(spark, path).select("poll_id", "location_id", "requested_at", "attempt_id").collect():
        key = (r.poll_id, r.location_id)
        sent[key] = min(sent.get(key, r.requested_at), r.requested_at)
    tried = {r.attempt_id: r.requested_at for r in catalog._attempts(spark, path).select("attempt_id", "requested_at").collect()}
    outcomes = catalog.resolve_fetch_attempts(spark, path).collect()
    ids = {r.attempt_id: r.id for r in catalog.parse_payloads(spark, path).select("attempt_id", "id").collect()}
    for r in outcomes:
        if r.outcome == "success" and ids[r.success_attempt_id] is not None:
            latest = (tried[r.success_attempt_id], r.success_attempt_id, ids[r.success_attempt_id])
            places[r.location_id] = max(places.get(r.location_id, latest), latest)
    times = defaultdict(list)
    for r in catalog.min_gap_filter(spark, path).select("id", "dt").collect():
        times[r.id].append(r.dt)
    want = {}
    for r in outcomes:
        if r.outcome == "failed":
            key = (r.poll_id, r.location_id)
            place = places.get(r.location_id, (None,))[-1]
            at = sent[key].timestamp()
            own = times[place] if place is not None else []
            before, after = max((t for t in own if t <= at), default=None), min((t for t in own if t > at), default=None)
            gap = None if before is None or after is None else after - before
            want[key] = (sent[key], place, before, after, gap, None if gap is None else gap > 10800)
    seconds = lambda t: None if t is None else int(t.timestamp())
    got = {(r.poll_id, r.location_id): (r.sent_at, r.place_id, seconds(r.previous_at), seconds(r.next_at), r.gap_seconds, r.in_hole) for r in catalog.failed_fetch_impact(spark, path).collect()}
    assert want and got == want
